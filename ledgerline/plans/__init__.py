"""Jobs and reports built from the operators. Every public function here takes a
SparkSession and the folder holding the landed tables, and returns a DataFrame.
"""
