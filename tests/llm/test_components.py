"""Connected components. The graphs are made up for the tests."""

from gamepulse.llm import components as module


def test_a_round_has_few_shuffles(spark, monkeypatch):
    exchanges = []

    def written(df, label):
        exchanges.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return original(df, label)

    original = module.written
    monkeypatch.setattr(module, "written", written)
    path = [(i, i + 1) for i in range(10, 40)]
    star = [(90, i) for i in range(50, 70)]
    edges = spark.createDataFrame([*path, *path, *star, (7, 7), (5, None)], "a long, b long")
    found = sorted(map(tuple, module.components(edges).collect()))
    assert found == [*((i, 10) for i in range(10, 41)), *((i, 50) for i in [*range(50, 70), 90])]
    assert max(exchanges) <= 3
