"""Chat formatting: exact round trips over several layouts. All chats are made up for the test."""

import hashlib
import json

from pyspark.sql import functions as F

from ledgerline.llm.chat import chat_digests, field_names, format_chats, masked_text, read_turns

TRICKY = ["", "plain", "\\", "\\\\", "###", "#####", "</turn>", "<\\/turn>", "a</turn>\n### user:\nb", "</turn", "# ##\\#", "é\n\n:\n", "tail\\", "<", "$1 \\$"]


def test_layouts_and_round_trip(spark):
    records = [{"messages": [{"role": r, "content": t} for r in ("user", "assistant", "a:b\n:")]} for t in TRICKY]
    records += [{"conversations": [{"from": "human", "value": t}, {"from": "gpt", "value": t}]} for t in TRICKY]
    records += [{"prompt": "p", "response": "r"}, {"instruction": "i", "input": None, "output": "o"}, {"prompt": 1, "completion": "c"}]
    want = [[(m.get("role", m.get("from")), m.get("content", m.get("value"))) for m in [*r.values()][0]] for r in records[:-3]]
    want += [[("user", "p"), ("assistant", "r")], [("user", "i"), ("user", ""), ("assistant", "o")], [("user", "1"), ("assistant", "c")]]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, json string")
    done = format_chats(df.select("id", F.parse_json("json").alias("record")))
    got = done.select("turns", read_turns(F.col("formatted")).alias("back"), masked_text(F.col("formatted"), F.col("mask")).alias("learned"), "formatted", "id")
    for row in got.collect():
        assert [tuple(t) for t in row.turns] == want[row.id] == [tuple(t) for t in row.back]
        assert row.learned == "".join(t for r, t in want[row.id] if r in ("assistant", "gpt"))
        assert row.formatted.count("</turn>") == len(row.turns) == row.formatted.count("###")


def test_unknown_layout_keeps_its_row(spark):
    row = format_chats(spark.sql("""select parse_json('{"a": 1, "b": [{"c": "x"}]}') record""")).withColumn("names", field_names(F.col("record"))).first()
    assert row.turns is None and row.formatted is None and row.names == "<a, b: ARRAY<<c>>>"


def test_digests_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "two"), (1, 0, "user", "one"), (1, 0, "user", "one"), (2, 0, None, None), (None, 5, "assistant", "x"), (3, None, "assistant", "")]
    df = spark.createDataFrame([(*r, "q") for r in rows], "conv_id long, turn long, role string, text string, record string")
    got = {r.conv_id: r for r in chat_digests(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].n_turns == 3 and got[1].turns_sha256 == digest("user\none\nuser\none\nassistant\ntwo\n") and got[1].loss_sha256 == digest("two")
    assert got[2].turns_sha256 == digest("\n\n") and got[2].loss_chars == 0 and got[None].loss_chars == 1 and got[3].n_turns == 1
    assert chat_digests(df.filter("false")).collect() == []
