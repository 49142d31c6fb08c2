"""Landings confirmed by checksums of buckets, with only unequal buckets compared by record."""

from roadlake.operators.reconcile import in_unequal_buckets, reconcile_records


def test_only_unequal_buckets_are_compared(spark):
    schema = "topic string, id string, fp string"
    sent = [(t, f"r{i}", f"f{i}") for t in "ab" for i in range(2000)]
    # Record 7 is missing, 8 changed, 9 landed twice, and two records were never sent.
    landed = [r for r in sent if r[:2] != ("a", "r7") and r[:2] != ("a", "r8")] + [("a", "r8", "x"), ("b", "r9", "f9"), ("b", "new", "f"), ("b", None, None)]
    sides = [spark.createDataFrame(rows, schema) for rows in (sent, landed)]
    some = in_unequal_buckets(*sides)
    assert 0 < some[0].count() < 200
    faults = [sorted(map(str, reconcile_records(*pair).where("status != 'matched'").collect())) for pair in (sides, some)]
    assert faults[0] == faults[1] and len(faults[0]) == 5
    assert [side.count() for side in in_unequal_buckets(sides[0], sides[0])] == [0, 0]
