"""Find runs of consecutive rows in the same state without sorting a unit's full history in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.functions.quoting import column
from faultline.operators.ordering import with_adjacent_rows
from faultline.sources.storage import materialize


def find_episodes(
    df: DataFrame,
    unit_col: str,
    time_col: str,
    id_col: str,
    state_col: str,
    idle_state: str,
) -> DataFrame:
    """Return one row per maximal run of a unit's rows in the same non-idle state, ordering rows by time and then id.

    The output has the unit, the state, ``episode_no`` (1-based per unit), ``n_rows``, the ``start`` and ``end``
    times, ``cleared`` (the time of the unit's next row) and ``since_last`` (time since the unit's previous episode
    in the same state ended). All four input columns must be non-null, and ``df`` should be stored or materialized.
    """
    aliases = {unit_col: "unit", time_col: "time", id_col: "id", state_col: "state"}
    rows = df.select(*(column(name).alias(alias) for name, alias in aliases.items()))
    boundaries = (
        with_adjacent_rows(rows, ["state", "time"], ["time", "id"], ["unit"])
        .filter(F.col("state") != idle_state)
        .selectExpr(
            "unit",
            "state",
            "time",
            "position AS row_no",
            "following.time AS cleared",
            "NOT previous.state <=> state AS opens",
            "NOT following.state <=> state AS closes",
        )
        .filter("opens OR closes")
    )
    # An episode ends either on the row that starts it or on the next boundary row.
    runs = (
        with_adjacent_rows(
            materialize(boundaries), ["row_no", "time", "cleared"], ["row_no"], ["unit"]
        )
        .filter("opens")
        .withColumn(
            "last", F.expr("if(closes, struct(row_no, time, cleared), following)")
        )
        .selectExpr("unit", "state", "row_no", "time AS start", "last")
    )
    episodes = with_adjacent_rows(
        materialize(runs), ["start"], ["row_no"], ["unit"]
    ).selectExpr(
        "unit",
        "state",
        "position AS episode_no",
        "last.row_no - row_no + 1 AS n_rows",
        "start",
        "last.time AS end",
        "last.cleared",
    )
    return with_adjacent_rows(
        materialize(episodes), ["end"], ["episode_no"], ["unit", "state"]
    ).select(
        F.col("unit").alias(unit_col),
        "episode_no",
        F.col("state").alias(state_col),
        "n_rows",
        "start",
        "end",
        "cleared",
        F.expr("start - previous.end AS since_last"),
    )
