"""Pick instants no closer than an interval: always the first one that is due after the last pick.

Every pick depends on the one before, so fixed buckets give wrong answers, and folding a group from end to end
would need all of it in one task. Instead a group's distinct instants are cut into stretches of 64 intervals:

1. Each stretch works out its own last pick for every way it can be entered. Only the instants of its first
   interval can be a first pick, and neighbours mostly end on the same last pick, so this handover is short.
2. The handovers of a group are chained, which tells each stretch the last pick before it.
3. Each stretch makes its picks from there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERVALS_PER_SEGMENT = 64

# For each index of `instants`, the index that is picked next. Due times (even) are sorted in among the instants
# (odd); a due time's place, less the due times before it, is the number of instants before it.
_SUCCESSORS_SQL = """transform(
    array_compact(transform(
        sort_array(flatten(transform(instants, instant -> array(2 * (instant + _interval), 2 * instant + 1)))),
        (value, place) -> if(value % 2 = 0, place, NULL)
    )),
    (place, index) -> place - index
)"""

# For each index at which the stretch can be entered, its last pick. The first stretch has only one such index.
_LAST_PICKS_SQL = """transform(
    sequence(0, if(stretch = 0, 0, least(successors[0], size(instants) - 1))),
    entry -> instants[aggregate(
        sequence(0, (element_at(instants, -1) - instants[0]) div _interval), entry,
        (pick, hop) -> if(successors[pick] < size(instants), successors[pick], pick)
    )]
)"""

# Each different last pick, with the latest first pick that leads to it.
_SEGMENT_TRANSITIONS_SQL = """filter(
    transform(last_picks, (pick, entry) -> named_struct('entered_by', instants[entry], 'last_pick', pick)),
    (way, entry) -> NOT way.last_pick <=> get(last_picks, entry + 1)
)"""

# The last pick before each stretch. A stretch that ends before anything is due passes on what it was given.
_PREVIOUS_PICKS_SQL = """aggregate(stretches, array(_origin), (picks, next) -> array_append(picks, coalesce(
    get(filter(next.handover, way -> way.entered_by >= element_at(picks, -1) + _interval), 0).last_pick,
    element_at(picks, -1)
)))"""

_PICKS_SQL = """aggregate(
    instants, array(picked_before),
    (picks, instant) -> if(instant >= element_at(picks, -1) + _interval, array_append(picks, instant), picks),
    picks -> slice(picks, 2, size(picks))
)"""


def throttle_timestamps(
    df: DataFrame, keys: Sequence[str], time: str, origin: str, interval_micros: str
) -> DataFrame:
    """The `keys` and `time` of each pick. The first is due one interval after `origin`.

    `origin` (a timestamp) and `interval_micros` are SQL expressions that are constant within a group.
    """
    group = [*keys, "_origin", "_interval"]
    # Declared never null, the join infers no filter for one side, and both uses of `stretches` share one shuffle.
    stretch = f"coalesce((instant - _origin) div (_interval * {INTERVALS_PER_SEGMENT}), 0) AS stretch"
    stretches = (
        df.selectExpr(
            *keys,
            f"unix_micros({time}) AS instant",
            f"unix_micros({origin}) AS _origin",
            f"bigint({interval_micros}) AS _interval",
        )
        .filter("instant >= _origin + _interval")
        .groupBy(*group, F.expr(stretch))
        .agg(F.expr("sort_array(collect_set(instant)) AS instants"))
    )
    entered = (
        stretches.selectExpr("*", f"{_SUCCESSORS_SQL} AS successors")
        .selectExpr("*", f"{_LAST_PICKS_SQL} AS last_picks")
        .selectExpr("*", f"{_SEGMENT_TRANSITIONS_SQL} AS handover")
        .groupBy(*group)
        .agg(F.expr("sort_array(collect_list(struct(stretch, handover))) AS stretches"))
        .selectExpr(
            *group,
            f"inline(arrays_zip(stretches.stretch, {_PREVIOUS_PICKS_SQL})) AS (stretch, picked_before)",
        )
    )
    return (
        stretches.join(entered.hint("merge"), [*group, "stretch"])
        .selectExpr(*keys, f"explode({_PICKS_SQL}) AS pick")
        .selectExpr(*keys, f"timestamp_micros(pick) AS {time}")
    )
