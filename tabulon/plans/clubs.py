"""Nested club records: a trophy struct and a list of famous players.

The struct or any of its fields may be NULL; the player list may be NULL,
empty, or hold NULL elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.sources.tables import read_table

CLUBS_TABLE = "club_rosters"
TROPHIES = ("UCL", "Premier", "Europa")


def read_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CLUBS_TABLE)


def clubs_flatten(clubs: DataFrame) -> DataFrame:
    """Trophy fields as columns and the player list as a count (NULL list: NULL)."""
    players = F.col("players_famous")
    return clubs.select(
        "club_id",
        *[F.col(f"trophies_won.{t}").alias(t.lower()) for t in TROPHIES],
        F.when(players.isNotNull(), F.size(players)).cast("int").alias("players"),
        "clubs_name",
        "position_this_season",
    )


def clubs_players_exploded(clubs: DataFrame) -> DataFrame:
    """One row per list element with its 0-based position (NULL elements kept)."""
    return clubs.select(
        "club_id",
        "clubs_name",
        F.posexplode("players_famous").alias("pos", "player"),
    ).withColumn("pos", F.col("pos").cast("int"))


def clubs_trophy_totals(clubs: DataFrame) -> DataFrame:
    """Per club name: clubs, trophy totals and the best league position."""
    return clubs.groupBy("clubs_name").agg(
        F.count(F.lit(1)).alias("clubs"),
        *[F.sum(F.col(f"trophies_won.{t}").cast("bigint")).alias(f"total_{t.lower()}") for t in TROPHIES],
        F.min("position_this_season").alias("best_position"),
    )


def clubs_player_sets(clubs: DataFrame) -> DataFrame:
    """Per club name: sorted distinct players and the sorted list with repeats.

    Players are first counted per (name, player), so the collect step sees
    each player once per name; the list with repeats is expanded from the
    counts.  Names whose clubs list nobody get two empty arrays.
    """
    names = clubs.select("clubs_name").distinct()
    counted = (
        clubs.select("clubs_name", F.explode("players_famous").alias("player"))
        .where(F.col("player").isNotNull())
        .groupBy("clubs_name", "player")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("clubs_name").alias("counted_name"))
        .agg(F.sort_array(F.collect_list(F.struct("player", "n"))).alias("pairs"))
    )
    empty = F.array().cast("array<string>")
    return names.join(counted, names["clubs_name"].eqNullSafe(counted["counted_name"]), "left").select(
        "clubs_name",
        F.coalesce(F.transform("pairs", lambda p: p["player"]), empty).alias("player_set"),
        F.coalesce(
            F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["player"], p["n"].cast("int")))), empty
        ).alias("player_list"),
    )


def _player_lists(players: DataFrame) -> DataFrame:
    """Each club's players in ``pos`` order, as (list_club, names)."""
    return players.groupBy(F.col("club_id").alias("list_club")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "player"))), lambda e: e["player"]).alias("names")
    )


def nest_clubs(flat: DataFrame, players: DataFrame) -> DataFrame:
    """Club records with a trophy struct and a player list, from a flat club and a flat player table.

    Neither is ever NULL: unknown counts are NULL inside the struct, and a club
    without players has an empty list.
    """
    joined = flat.join(_player_lists(players), F.col("club_id") == F.col("list_club"), "left")
    return joined.select(
        "club_id",
        F.struct(*TROPHIES).alias("trophies_won"),
        F.coalesce("names", F.array().cast("array<string>")).alias("players_famous"),
        "clubs_name",
        "position_this_season",
    )


def rebuild_clubs(flat: DataFrame, players: DataFrame) -> DataFrame:
    """Nested club records rebuilt from ``clubs_flatten`` and ``clubs_players_exploded`` rows.

    ``trophies_won`` becomes a struct again (NULL when all three counts are
    NULL), and ``players_famous`` the list of players in ``pos`` order:
    NULL when the flat ``players`` count is NULL, empty when it is 0.  The
    list is gathered per club, so its size is the club's own list.
    """
    lists = _player_lists(players)
    trophies = F.struct(*[F.col(t.lower()).alias(t) for t in TROPHIES])
    no_trophies = F.col("ucl").isNull() & F.col("premier").isNull() & F.col("europa").isNull()
    joined = flat.join(lists, flat["club_id"] == lists["list_club"], "left")
    return joined.select(
        "club_id",
        F.when(~no_trophies, trophies).alias("trophies_won"),
        F.when(F.col("players").isNotNull(), F.coalesce(F.col("names"), F.array().cast("array<string>"))).alias(
            "players_famous"
        ),
        "clubs_name",
        "position_this_season",
    )


def clubs_flatten_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs_flatten(read_clubs(spark, data_dir))


def clubs_players_exploded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs_players_exploded(read_clubs(spark, data_dir))


def clubs_trophy_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs_trophy_totals(read_clubs(spark, data_dir))


def clubs_player_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clubs_player_sets(read_clubs(spark, data_dir))
