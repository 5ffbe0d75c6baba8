"""Hand-sized cases for the energy operators."""

from foldwise.plans import energy

def test_zero_run_rules(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    base = dt.datetime(2016, 1, 1)
    rows = []
    # meter 2: a 50-hour zero run in summer (kept) and one in January (flagged)
    for h in range(60):
        rows.append((1, 2, base + dt.timedelta(hours=h), 0.0 if h < 50 else 1.0))
    for h in range(4000, 4060):
        rows.append((1, 2, base + dt.timedelta(hours=h), 0.0 if h < 4050 else 1.0))
    # meter 0: a single zero is flagged
    rows.append((2, 0, base, 0.0))
    rows.append((2, 0, base + dt.timedelta(hours=1), 5.0))
    df = spark.createDataFrame(rows, "building_id long, meter tinyint, timestamp timestamp_ntz, "
                                     "meter_reading double")
    out = energy.flag_zero_runs(df)
    got = {(r.building_id, r.meter, r.timestamp): (r.run_length, r.bad) for r in out.collect()}
    assert got[(1, 2, base)] == (50, True)
    assert got[(1, 2, base + dt.timedelta(hours=4000))] == (50, False)
    assert got[(1, 2, base + dt.timedelta(hours=55))] == (0, False)
    assert got[(2, 0, base)] == (1, True)
    assert out.where(F.col("bad")).count() == 51
