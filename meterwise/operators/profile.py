"""Widening readings into one profile row per meter and minute.

Two forms are provided.

* The join-tree form follows the source system literally: the phases of each
  channel are combined by their exact time, and the channels are chained by left
  joins on the minute. Repeated readings multiply rows. The individual
  pivots, pairs and joins are useful views of their own.
* The aggregate form is what the sync loads. After exact repeats are collapsed
  and conflicting meters are held back, a minute holds at most one reading per
  series, and then the whole join tree equals one ``groupBy(meter, minute)``
  with a presence flag, a time and a value per measure, masked by the tree in
  ``PROFILE_TREE``. It plans as one shuffle instead of a dozen joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwise.functions import cut_to_minute
from meterwise.settings import ALL_PHASES, POWER_FACTOR, PROFILE_TREE

KEY = ["meter_id", "ts"]


def _series_pred(channel: str, phase: int | None) -> Column:
    c = F.col("channel") == F.lit(channel)
    return c & (F.col("phase").isNull() if phase is None else F.col("phase") == F.lit(phase))


def profile_series() -> Column:
    """Whether a reading belongs to a series that the profile rows have a measure of."""
    channels = sorted({channel for _col, channel, *_ in PROFILE_TREE})
    return F.col("channel").isin(channels) & ((F.col("channel") != POWER_FACTOR) | (F.col("phase") == ALL_PHASES))


#: Combinations of repeated readings that are written in one go; more are dealt to several tasks.
BLOCK = 10_000


def _values_at(window: DataFrame, time: Column, **series: Column) -> DataFrame:
    """One list of values per series for each meter and time, as ``ts``, at which the first series has a reading.

    All series are read by one scan and brought together by one shuffle.
    """
    wanted = reduce(Column.__or__, series.values())
    at = window.where(wanted).groupBy("meter_id", time.alias("ts")).agg(
        *[F.collect_list(F.when(which, F.struct("value"))).alias(name) for name, which in series.items()]
    )
    found = at.where(F.size(next(iter(series))) > 0)
    return found.select("ts", "meter_id", *[F.col(name)["value"].alias(name) for name in series])


def _combined(lists: DataFrame) -> DataFrame:
    """Every combination of one value from each list of a row; a missing or empty list gives a null.

    Repeated readings multiply, so one meter and time can have more combinations than
    a task can write. Such lists are cut into pieces, and each combination of pieces is
    a row of its own that any task can take.
    """
    names = [c for c in lists.columns if c not in KEY]
    rows = reduce(Column.__mul__, [F.greatest(F.size(n), F.lit(1)).cast("double") for n in names])
    length = round(BLOCK ** (1 / len(names)))

    def pieces(name: str) -> Column:
        starts = F.sequence(F.lit(1), F.size(name), F.lit(length))
        return F.when(F.size(name) > 0, F.transform(starts, lambda at: F.slice(name, at, length)))

    def exploded(df: DataFrame, of=F.col) -> DataFrame:
        for name in names:
            df = df.withColumn(name, F.explode_outer(of(name)))
        return df

    # A set number of partitions: adaptive execution would merge these, as their rows are few and small.
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = exploded(lists.where(rows > BLOCK), pieces).repartition(tasks)
    return exploded(lists.where(rows <= BLOCK)).unionByName(exploded(blocks))


def _phase_values(window: DataFrame, channel: str, prefix: str | None = None) -> DataFrame:
    phases = {f"{prefix or channel}_{x}": _series_pred(channel, p) for p, x in enumerate("abc")}
    return _values_at(window, F.col("ts"), **phases).withColumn("ts", cut_to_minute("ts"))


def _energy_values(window: DataFrame, imp: str, exp: str) -> DataFrame:
    return _values_at(window, cut_to_minute("ts"), **{name: _series_pred(name, None) for name in (imp, exp)})


def pivot_phases(window: DataFrame, channel: str, prefix: str | None = None) -> DataFrame:
    """Phases 0, 1, 2 of one channel as three columns, anchored on phase 0.

    Phases 1 and 2 must have the exact time of the phase-0 reading, so readings
    seconds apart do not pair; ``ts`` is the phase-0 time cut to the minute.
    """
    return _combined(_phase_values(window, channel, prefix))


def pair_energy(window: DataFrame, imp: str, exp: str) -> DataFrame:
    """Import with export of one energy kind per meter and minute, anchored on import."""
    return _combined(_energy_values(window, imp, exp))


def power_factor(window: DataFrame) -> DataFrame:
    """The all-phase power factor per meter and minute."""
    rows = window.where(_series_pred("pf", ALL_PHASES))
    return rows.select(cut_to_minute("ts").alias("ts"), "meter_id", F.col("value").alias("pf"))


def join_on_minute(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows extended with every right row of the same meter and minute, or nulls."""
    right_cols = [c for c in right.columns if c not in KEY]
    return left.join(right, KEY, "left").select("ts", "meter_id", *[c for c in left.columns if c not in KEY], *right_cols)


def pivot_current(window: DataFrame) -> DataFrame:
    return pivot_phases(window, "i")


def pivot_voltage(window: DataFrame) -> DataFrame:
    return pivot_phases(window, "v")


def pivot_angle(window: DataFrame) -> DataFrame:
    return pivot_phases(window, "ang")


def pivot_thd_current(window: DataFrame) -> DataFrame:
    return pivot_phases(window, "thdi")


def pivot_thd_voltage(window: DataFrame) -> DataFrame:
    return pivot_phases(window, "thdv")


def pair_active_energy(window: DataFrame) -> DataFrame:
    return pair_energy(window, "kwh_imp", "kwh_exp")


def pair_reactive_energy(window: DataFrame) -> DataFrame:
    return pair_energy(window, "kvarh_imp", "kvarh_exp")


def join_current_voltage(window: DataFrame) -> DataFrame:
    return join_on_minute(pivot_current(window), pivot_voltage(window))


def join_angle_reactive(window: DataFrame) -> DataFrame:
    """Angle rows with the reactive energy of their minute; combined only once both are together."""
    return _combined(join_on_minute(_phase_values(window, "ang"), _energy_values(window, "kvarh_imp", "kvarh_exp")))


def join_energy_voltage(window: DataFrame) -> DataFrame:
    """Active energy rows with the voltage of their minute; combined only once both are together."""
    return _combined(join_on_minute(_energy_values(window, "kwh_imp", "kwh_exp"), _phase_values(window, "v")))


MEASURE_ORDER = [node[0] for node in PROFILE_TREE]


def assemble_tree(window: DataFrame) -> DataFrame:
    """All fourteen measures by the literal nested left-join tree; repeats multiply."""
    wide = join_on_minute(join_current_voltage(window), join_angle_reactive(window))
    wide = join_on_minute(wide, power_factor(window))
    wide = join_on_minute(wide, pair_active_energy(window))
    return wide.select("meter_id", "ts", *MEASURE_ORDER)


def assemble_minutes(series: DataFrame) -> DataFrame:
    """All fourteen measures per meter and minute by one aggregate over series rows.

    ``series`` comes from ``series_minutes``: one row per meter, minute and
    series with its reading. Output has one row per meter and minute with any
    reading: ``anchored`` when a phase-0 current reading exists, ``conflict``
    when a series holds two different readings. A measure is filled when its
    reading and every reading it hangs on exist (presence counts, not the
    value), and ``exact`` nodes share their parent's exact time.

    The series rows of a minute already share a partition (``windows.by_minute``),
    so nothing is shuffled here.
    """
    aggs = [F.max("conflict").alias("conflict")]
    for col, channel, phase, _parent, _match in PROFILE_TREE:
        pred = _series_pred(channel, phase)
        aggs += [
            F.max(F.when(pred, F.col("ts"))).alias(f"{col}__ts"),
            F.max(F.when(pred, F.col("value"))).alias(f"{col}__v"),
        ]
    grouped = series.groupBy("meter_id", "minute").agg(*aggs)
    ok: dict[str, Column] = {}
    for col, _channel, _phase, parent, match in PROFILE_TREE:
        cond = F.col(f"{col}__ts").isNotNull()
        if parent is not None:
            cond = cond & ok[parent]
        if match == "exact":
            cond = cond & (F.col(f"{col}__ts") == F.col(f"{parent}__ts"))
        ok[col] = cond
    return grouped.select(
        "meter_id",
        F.col("minute").alias("ts"),
        F.col("i_a__ts").isNotNull().alias("anchored"),
        "conflict",
        *[F.when(ok[col], F.col(f"{col}__v")).alias(col) for col in MEASURE_ORDER],
    )


def mark_held(minutes: DataFrame) -> DataFrame:
    """Add ``held``: the meter has a conflict in any minute of its window.

    A window over the meter's minute rows (one per minute, so bounded by the
    window's length) avoids joining the minute table back to itself.
    """
    from pyspark.sql import Window

    return minutes.withColumn("held", F.max("conflict").over(Window.partitionBy("meter_id")))
