"""Column expressions: built-in Spark functions only, so they stay inside code generation."""

from ledgerline.functions.columns import (
    calendar_parts, display_label, entity_code, epoch_ms_to_time, map_values, round_half_even,
    season, slug, status_label, time_to_epoch_ms, title_label, truncate_to_int, weekday,
)

__all__ = [
    "calendar_parts", "display_label", "entity_code", "epoch_ms_to_time", "map_values", "round_half_even",
    "season", "slug", "status_label", "time_to_epoch_ms", "title_label", "truncate_to_int", "weekday",
]
