"""Team-versus-league shot maps.

Shots are mirrored into one attacking half and counted in a 20 x 23 grid of
4 ft cells.  A team's rate is its shots per game in each cell; the league
rate is the season's shots per cell over two teams per game.  The excess
map is the difference, and the smoothed map blurs it with a Gaussian.

Dense grids come from ``explode(sequence(...))`` on the (season, team) rows,
never from a cross join.  The league table has at most 460 rows per season,
and the blur kernels are constant-size tables, so those are the only sides
sent whole to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puckframe.functions import geometry as G
from puckframe.session import cut_lineage

CELL_KEYS = ["y_mid", "goal_mid"]
# Shot columns the map pipeline reads.
MAP_COLUMNS = ["season", "team_shot", "game_id", "rink_side", "x_shot", "y_shot"]


def attack_coordinates(shots: DataFrame) -> DataFrame:
    """Mirror shots with a raw side into one half and find their grid cell."""
    right = F.col("rink_side") == "right"
    x_att = F.when(right, -F.col("x_shot")).otherwise(F.col("x_shot"))
    y_att = F.when(right, -F.col("y_shot")).otherwise(F.col("y_shot"))
    out = shots.where(F.col("rink_side").isNotNull()).select(
        "*", x_att.alias("x_att"), y_att.alias("y_att")
    )
    goal_dist = G.NET_X - F.col("x_att")
    y_map = -F.col("y_att")
    y_bin = G.right_closed_bin(y_map, G.Y_LOW, G.Y_HIGH)
    dist_bin = G.right_closed_bin(goal_dist, G.DIST_LOW, G.DIST_HIGH)
    in_grid = y_bin.isNotNull() & dist_bin.isNotNull()
    out = out.withColumns(
        {
            "goal_dist": goal_dist,
            "y_bin": F.when(in_grid, y_bin),
            "dist_bin": F.when(in_grid, dist_bin),
        }
    )
    return out.withColumns(
        {
            "y_mid": (G.Y_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.col("y_bin")).cast("double"),
            "goal_mid": (G.DIST_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.col("dist_bin")).cast(
                "double"
            ),
        }
    )


def games_per_team(shots: DataFrame) -> DataFrame:
    """Distinct games in which each team took a located shot, per season."""
    return (
        shots.select("season", "team_shot", "game_id")
        .distinct()
        .groupBy("season", "team_shot")
        .agg(F.count("*").alias("games"))
    )


def _with_cells(df: DataFrame) -> DataFrame:
    """Repeat each row once per grid cell, with the cell's midpoints."""
    cell = F.explode(F.sequence(F.lit(0), F.lit(G.GRID_CELLS - 1))).alias("_cell")
    out = df.select("*", cell)
    return out.select(
        *[c for c in df.columns],
        (G.Y_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.pmod("_cell", F.lit(G.Y_BINS))).cast(
            "double"
        ).alias("y_mid"),
        (G.DIST_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.floor(F.col("_cell") / G.Y_BINS)).cast(
            "double"
        ).alias("goal_mid"),
    )


def league_shot_rate(cells: DataFrame, shots: DataFrame) -> DataFrame:
    """League shots per hour in every cell, per season.

    ``cells`` is the output of :func:`attack_coordinates`; ``shots`` are all
    located shots, whose distinct games per season form the denominator.  A
    game counts for the season even when none of its shots falls in a cell.
    """
    games = (
        shots.select("season", "game_id")
        .distinct()
        .groupBy("season")
        .agg(F.count("*").alias("n_games"))
    )
    counts = (
        cells.where(F.col("y_mid").isNotNull())
        .groupBy("season", *CELL_KEYS)
        .agg(F.count("*").alias("total"))
    )
    dense = _with_cells(games)
    return (
        dense.join(counts, ["season", *CELL_KEYS], "left")
        .select(
            "season",
            *CELL_KEYS,
            F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
            "n_games",
        )
        .withColumn("league_average", F.col("total") / (2.0 * F.col("n_games")))
        .drop("n_games")
    )


def team_shot_rate(cells: DataFrame, per_team_games: DataFrame) -> DataFrame:
    """Each team's shots per game in every cell, per season."""
    counts = (
        cells.where(F.col("y_mid").isNotNull())
        .groupBy("season", "team_shot", *CELL_KEYS)
        .agg(F.count("*").alias("total"))
    )
    dense = _with_cells(per_team_games.withColumnRenamed("games", "games_per_team")).alias("d")
    counts = counts.alias("c")
    on = (
        (F.col("d.season") == F.col("c.season"))
        & F.col("d.team_shot").eqNullSafe(F.col("c.team_shot"))
        & (F.col("d.y_mid") == F.col("c.y_mid"))
        & (F.col("d.goal_mid") == F.col("c.goal_mid"))
    )
    total = F.coalesce(F.col("c.total"), F.lit(0)).cast("bigint")
    return dense.join(counts, on, "left").select(
        F.col("d.season").alias("season"),
        F.col("d.team_shot").alias("team_shot"),
        F.col("d.y_mid").alias("y_mid"),
        F.col("d.goal_mid").alias("goal_mid"),
        total.alias("total"),
        F.col("d.games_per_team").cast("bigint").alias("games_per_team"),
        (total / F.col("d.games_per_team")).alias("average_per_hour"),
    )


def excess_shot_map(team_rates: DataFrame, league_rates: DataFrame) -> DataFrame:
    """Team rate minus league rate in every cell of every team's map."""
    league = league_rates.select("season", *CELL_KEYS, "league_average")
    return team_rates.join(league, ["season", *CELL_KEYS], "inner").select(
        "season",
        "team_shot",
        *CELL_KEYS,
        "total",
        "games_per_team",
        "average_per_hour",
        "league_average",
        (F.col("average_per_hour") - F.col("league_average")).alias("raw_diff"),
    )


def excess_shot_map_from_shots(shots: DataFrame) -> DataFrame:
    """The whole map pipeline from located shots (with ``rink_side``).

    The team counts, the games per team and the league's games all start
    from the shots; the few columns they use are materialized once to the
    shared checkpoint folder, so the game documents are read and
    de-duplicated once rather than once per branch.
    """
    shots = cut_lineage(shots.select(*MAP_COLUMNS))
    cells = attack_coordinates(shots)
    return excess_shot_map(
        team_shot_rate(cells, games_per_team(shots)), league_shot_rate(cells, shots)
    )


def _kernel(spark: SparkSession, n: int, sigma: float, radius: int) -> DataFrame:
    """Blur weights as (target, source, weight) for an axis of ``n`` cells.

    Reflected offsets that land on the same source cell are summed.  The
    table has at most ``n * (2 * radius + 1)`` rows, whatever the data size.
    """
    weights: dict[tuple[int, int], float] = {}
    for target in range(n):
        for offset, w in G.gaussian_weights(sigma, radius):
            key = (target, G.reflect_index(target + offset, n))
            weights[key] = weights.get(key, 0.0) + w
    rows = [(t, s, w) for (t, s), w in sorted(weights.items())]
    return spark.createDataFrame(rows, "target int, source int, weight double")


def smoothed_shot_map(excess: DataFrame, sigma: float = 1.5, radius: int = 6) -> DataFrame:
    """Gaussian blur of ``raw_diff`` over each (season, team) grid.

    Separable: one pass along the lateral axis, one along the distance axis,
    each a join with a constant-size kernel table and a sum per target cell.
    """
    spark = excess.sparkSession
    grid = excess.select(
        "season",
        "team_shot",
        ((F.col("goal_mid") - (G.DIST_LOW + G.BIN_FEET / 2)) / G.BIN_FEET).cast("int").alias("gi"),
        ((F.col("y_mid") - (G.Y_LOW + G.BIN_FEET / 2)) / G.BIN_FEET).cast("int").alias("yi"),
        F.col("raw_diff").alias("v"),
    )
    ky = F.broadcast(_kernel(spark, G.Y_BINS, sigma, radius))
    kg = F.broadcast(_kernel(spark, G.DIST_BINS, sigma, radius))
    pass_y = (
        grid.join(ky, grid["yi"] == ky["source"])
        .groupBy("season", "team_shot", "gi", F.col("target").alias("yi"))
        .agg(F.sum(F.col("weight") * F.col("v")).alias("v"))
    )
    pass_g = (
        pass_y.join(kg, pass_y["gi"] == kg["source"])
        .groupBy("season", "team_shot", F.col("target").alias("gi"), "yi")
        .agg(F.sum(F.col("weight") * F.col("v")).alias("smoothed"))
    )
    return pass_g.select(
        "season",
        "team_shot",
        (G.Y_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.col("yi")).cast("double").alias("y_mid"),
        (G.DIST_LOW + G.BIN_FEET / 2 + G.BIN_FEET * F.col("gi")).cast("double").alias("goal_mid"),
        "smoothed",
    )


def shot_map_range(smoothed: DataFrame) -> DataFrame:
    """Symmetric colour range: +/- the largest absolute smoothed value."""
    return (
        smoothed.groupBy("season", "team_shot")
        .agg(F.max(F.abs("smoothed")).alias("max_diff"))
        .select("season", "team_shot", (-F.col("max_diff")).alias("min_diff"), "max_diff")
    )


def shot_map_matrix(smoothed: DataFrame) -> DataFrame:
    """Each smoothed map as rows by distance midpoint and columns by lateral midpoint.

    One map has exactly 460 cells, so gathering a map into one row is bounded.
    """
    cells = F.array_sort(F.collect_list(F.struct("goal_mid", "y_mid", "smoothed")))
    maps = smoothed.groupBy("season", "team_shot").agg(cells.alias("cells"))
    n_y = G.Y_BINS
    matrix = F.transform(
        F.sequence(F.lit(0), F.lit(G.DIST_BINS - 1)),
        lambda i: F.transform(
            F.sequence(F.lit(0), F.lit(n_y - 1)),
            lambda j: F.element_at("cells", i * n_y + j + 1).getField("smoothed"),
        ),
    )
    goal_mids = F.transform(
        F.sequence(F.lit(0), F.lit(G.DIST_BINS - 1)),
        lambda i: F.element_at("cells", i * n_y + 1).getField("goal_mid"),
    )
    y_mids = F.transform(
        F.sequence(F.lit(0), F.lit(n_y - 1)),
        lambda j: F.element_at("cells", j + 1).getField("y_mid"),
    )
    return maps.select(
        "season",
        "team_shot",
        goal_mids.alias("goal_mids"),
        y_mids.alias("y_mids"),
        matrix.alias("matrix"),
    )
