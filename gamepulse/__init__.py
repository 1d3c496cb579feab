"""gamepulse: a Spark-native warehouse for game player activity, prices and reviews.

Raw collector output (hourly polls, 5-minute archives, price-history documents, store pages,
reviews, monthly charts and pipeline logs) is staged, deduplicated and turned into a star schema,
then into four analyses: life after launch, activity health, discount effect and unusual days,
plus serving queries, pipeline monitoring and data-quality checks.

Every model is a function from DataFrames to a DataFrame; :class:`gamepulse.plans.warehouse.Warehouse`
wires them together lazily over one folder of raw inputs, and :mod:`gamepulse.jobs` exposes each
report as ``job(spark, root)``.
"""

__version__ = "0.1.0"
