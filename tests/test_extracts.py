"""Extracts compared by ranges, on small tables made up for the tests."""

from renewbook.plans import extracts

SCHEMA = "id long, name string, note string"


def test_changes_are_found_and_named(spark):
    same = [(i, f"n{i}", None) for i in range(100, 200)]
    old = [*same, (1, "a", None), (2, "b", "x"), (3, "c", None), (3, "c", None), (4, None, "v"), (5, "gone", ""), (-7, "k", "k"), (None, "no key", "")]
    new = [*same[::-1], (1, "a", None), (2, "B", "y"), (3, "c", None), (4, "v", None), (6, "new", None), (6, "new", None), (-7, "k", "K")]
    both = [spark.createDataFrame(rows, SCHEMA) for rows in (new, old)]
    found = {r["row_id"]: tuple(r)[1:] for r in extracts.compare_extracts(*both, "id", range_keys=10).collect()}
    assert found == {
        2: ("changed", 1, 1, ["name", "note"]),
        3: ("changed", 2, 1, []),
        4: ("changed", 1, 1, ["name", "note"]),
        5: ("dropped", 1, 0, []),
        6: ("added", 0, 2, []),
        -7: ("changed", 1, 1, ["note"]),
    }
    swapped = {r["row_id"]: (r["change"], r["new_rows"], r["old_rows"]) for r in extracts.compare_extracts(*both[::-1], "id", range_keys=10).collect()}
    turned = {"added": "dropped", "dropped": "added", "changed": "changed"}
    assert swapped == {i: (turned[change], old_rows, new_rows) for i, (change, old_rows, new_rows, _) in found.items()}
    assert extracts.compare_extracts(both[0], both[0], "id").count() == 0
    assert extracts.compare_extracts(both[0].where("false"), both[0].where("false"), "id").count() == 0


def test_equal_ranges_are_not_read_again(spark, scratch):
    def written(name, changed):
        rows = spark.range(0, 100_000, 1, 10).selectExpr("id", f"if(id in ({changed}), 'other', 'same') as value")
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    new, old = written("new", "41234, 41999"), written("old", "-1")
    ranges = extracts.differing_ranges(new, old, "id", 100)
    assert sorted(r[0] for r in ranges.collect()) == [412, 419]
    stretches = extracts.covering_ranges(ranges)
    assert stretches == [(412, 412), (419, 419)]
    again = extracts.rows_in_ranges(new, "id", ranges, stretches, 100)
    assert sorted(r["id"] for r in again.collect()) == [*range(41200, 41300), *range(41900, 42000)]
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,41200)" in plan and "LessThanOrEqual(id,41299)" in plan
    # Where many ranges differ, wider ones of the tree cover them.
    many = spark.range(0, 4000, 2).withColumnRenamed("id", "range")
    assert extracts.covering_ranges(many, most=300) == [(0, 4031)]


def test_only_rows_that_differ_are_compared_by_column(spark):
    # One row of each range differs, so every range is read again.
    old = spark.range(0, 2000, 1, 4).selectExpr("id", "'same' as name", "cast(null as string) as note")
    new = old.selectExpr("id", "if(id % 10 = 3, 'other', name) as name", "note")
    found = extracts.compare_extracts(new, old, "id", range_keys=10)
    assert {(r["row_id"], *r["changed_columns"]) for r in found.collect()} == {(i, "name") for i in range(3, 2000, 10)}
    compared = spark.read.parquet(*found.inputFiles())
    assert compared.count() == 2 * 200 and compared.where("row_id % 10 <> 3").count() == 0
