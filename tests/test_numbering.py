"""Lookup numbering: ids continue after the largest id, in code-point order of the names."""

from pyspark.sql import functions as F

from ridewise.operators import core
from ridewise.schemas import CORE_SCHEMAS


def _names(spark, n):
    # Names in shuffled order, with a few non-ASCII and case variants.
    values = [f"name {i:05d}" for i in range(n)] + ["Éclair", "éclair", "Zeta", "zeta", "ß"]
    rows = [("locations", v) for v in reversed(values)] + [("vehicle_types", "Bike"), ("vehicle_types", "Auto")]
    return spark.createDataFrame(rows, "lookup string, name string"), values


def _check(spark):
    names, values = _names(spark, 300)
    existing = {
        "locations": spark.createDataFrame([(7, "name 00003")], CORE_SCHEMAS["locations"]),
        "vehicle_types": spark.createDataFrame([], CORE_SCHEMAS["vehicle_types"]),
    }
    numbered, counts = core.new_lookup_names(names, existing)
    got = {(r.lookup, r.name): r.id for r in numbered.collect()}
    fresh = sorted(v for v in values if v != "name 00003")
    expected = {("locations", v): 8 + i for i, v in enumerate(sorted(fresh, key=lambda x: x.encode("utf-8")))}
    expected.update({("vehicle_types", "Auto"): 1, ("vehicle_types", "Bike"): 2})
    assert got == expected
    assert counts == {"locations": len(fresh), "vehicle_types": 2}


def test_ids_follow_name_order_across_range_partitions(spark):
    _check(spark)


def test_extend_lookup_keeps_given_rows(spark):
    staged = spark.createDataFrame([("Sedan",), ("Auto",), (None,), ("Sedan",)], "vehicle_type string")
    given = spark.createDataFrame([(5, "Auto")], CORE_SCHEMAS["vehicle_types"])
    out = core.extend_lookup(staged, given, "vehicle_types").orderBy("vehicle_type_id").collect()
    assert [tuple(r) for r in out] == [(5, "Auto"), (6, "Sedan")]
    assert core.extend_lookup(staged.where(F.lit(False)), given, "vehicle_types").count() == 1


def test_known_names_are_not_numbered(spark, monkeypatch):
    monkeypatch.setattr(core, "in_ranges", None)
    known = spark.createDataFrame([(1, "Auto")], CORE_SCHEMAS["vehicle_types"])
    names = spark.createDataFrame([("vehicle_types", "Auto")], "lookup string, name string")
    numbered, counts = core.new_lookup_names(names, {"vehicle_types": known})
    assert numbered.columns == ["lookup", "name", "id"] and numbered.isEmpty() and counts == {}
