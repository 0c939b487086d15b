"""Dated team rosters: who belonged to which team and when, and how that agrees with the box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.expressions import local_date_of_tipoff, start_year_of_game, try_instant
from courtside.operators.box_scores import played
from courtside.operators.deliveries import latest_per_key
from courtside.plans import sql_text
from courtside.session import use_utc
from courtside.sources import raw

ENTRY_KEY = ("snapshot_date", "team_id", "personId")


def membership_spells(rosters: DataFrame) -> DataFrame:
    """One row per unbroken run of a team's snapshots that list a person with one jersey and position.

    A run ends on the day of the team's next snapshot; null jerseys and
    positions are values like others.  Of entries that repeat a person in a
    snapshot, the one with the greatest id counts.
    """
    # a team has at most one snapshot a day, so its dates are few
    by_date = Window.partitionBy("team_id").orderBy("snapshot_date")
    dates = rosters.select("team_id", "snapshot_date").distinct().select(
        "team_id",
        "snapshot_date",
        F.row_number().over(by_date).alias("number"),
        F.lead("snapshot_date").over(by_date).alias("next_date"),
    )
    entries = latest_per_key(rosters, ENTRY_KEY, "entry_id").join(dates, ["team_id", "snapshot_date"])
    alike = ("personId", "team_id", "jersey", "position")
    # within a run, the snapshot's number and the entry's place rise together
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("number"))
    return (
        entries.withColumn("run", F.col("number") - place)
        .groupBy(*alike, "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.max_by("next_date", "number").alias("valid_to"),
            F.count(F.lit(1)).alias("snapshots"),
        )
        .select("personId", "team_id", "valid_from", "valid_to", "jersey", "position", "snapshots")
    )


def roster_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who belonged to which team, with jersey and position, from when to when."""
    return membership_spells(raw.read_rosters(spark, source_dir))


def reconcile(box: DataFrame, rosters: DataFrame, teams: DataFrame) -> DataFrame:
    """Games of each person, season and team, by whether the team's roster of that day listed the person.

    The roster of a day is the team's latest snapshot up to it.  It is looked
    up once for each day a team played, not for each box score.  A game
    without a usable date, or before the team's first snapshot, counts as
    unknown.  People whom a roster of the season lists but who never played
    have no games.
    """
    lines = (
        played(latest_per_key(box, raw.BOX_SCORE_KEY))
        .join(teams.select("team_id", F.col("city").alias("playerteamCity")), "playerteamCity")
        .select(
            "personId",
            start_year_of_game("gameId").alias("season"),
            "team_id",
            F.when(try_instant("gameDate").isNotNull(), local_date_of_tipoff("gameDate")).alias("day"),
        )
    )
    listed = rosters.select("personId", "team_id", F.col("snapshot_date").alias("latest")).distinct()
    snapshots = listed.select("team_id", F.col("latest").alias("day"), "latest").distinct()
    days = lines.where("day is not null").select("team_id", "day").distinct()
    so_far = Window.partitionBy("team_id").orderBy("day")  # few days a team
    rosters_of_days = (
        days.withColumn("latest", F.lit(None).cast("date"))
        .unionByName(snapshots)
        .groupBy("team_id", "day")
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.last("latest", ignorenulls=True).over(so_far))
    )
    # first one row per person, team and roster, so that the entries meet counts instead of box scores
    counts = (
        lines.join(rosters_of_days, ["team_id", "day"], "left")
        .groupBy("personId", "season", "team_id", "latest")
        .agg(F.count(F.lit(1)).alias("games"))
        .join(listed.withColumn("found", F.lit(True)), ["personId", "team_id", "latest"], "left")
    )
    known, found = F.col("latest").isNotNull(), F.col("found").isNotNull()
    key = ("personId", "season", "team_id")
    from_games = counts.select(
        *key,
        "games",
        F.when(found, F.col("games")).otherwise(0).alias("listed_games"),
        F.when(known & ~found, F.col("games")).otherwise(0).alias("unlisted_games"),
        F.when(~known, F.col("games")).otherwise(0).alias("unknown_games"),
        F.lit(0).alias("snapshots"),
    )
    none = F.lit(0).cast("long")
    from_rosters = rosters.select(*key, "snapshot_date").distinct().select(
        *key, none.alias("games"), none.alias("listed_games"), none.alias("unlisted_games"), none.alias("unknown_games"),
        F.lit(1).alias("snapshots"),
    )
    totals = ("games", "listed_games", "unlisted_games", "unknown_games", "snapshots")
    return from_games.unionByName(from_rosters).groupBy(*key).agg(*[F.sum(t).cast("long").alias(t) for t in totals])


def roster_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players' games by whether their team listed them that day, and listed players who never played."""
    use_utc(spark)
    return reconcile(
        raw.read_box_scores(spark, source_dir), raw.read_rosters(spark, source_dir), raw.read_teams(spark, source_dir)
    )


# ---------------------------------------------------------------- results stated in SQL

ROSTER_HISTORY_SQL = (
    "WITH e AS (SELECT * FROM rosters QUALIFY row_number() OVER (PARTITION BY snapshot_date, team_id, personId "
    "ORDER BY entry_id DESC) = 1), "
    "d AS (SELECT DISTINCT team_id, snapshot_date FROM rosters), "
    "n AS (SELECT *, lead(snapshot_date) OVER t AS next_date, lag(snapshot_date) OVER t AS last_date FROM d "
    "WINDOW t AS (PARTITION BY team_id ORDER BY snapshot_date)), "
    # an entry starts a run unless the team's snapshot before lists the person alike
    "s AS (SELECT e.*, n.next_date, CASE WHEN b.entry_id IS NULL THEN 1 ELSE 0 END AS starts FROM e "
    "JOIN n USING (team_id, snapshot_date) LEFT JOIN e b ON b.team_id = e.team_id AND b.personId = e.personId "
    "AND b.snapshot_date = n.last_date AND b.jersey IS NOT DISTINCT FROM e.jersey "
    "AND b.position IS NOT DISTINCT FROM e.position), "
    "r AS (SELECT *, sum(starts) OVER (PARTITION BY personId, team_id ORDER BY snapshot_date) AS run FROM s) "
    "SELECT personId, team_id, min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to, "
    "first(jersey) AS jersey, first(position) AS position, count(*) AS snapshots "
    "FROM r GROUP BY personId, team_id, run"
)
ROSTER_RECONCILIATION_SQL = (
    f"WITH p AS (SELECT b.personId, b.season, t.team_id, CASE WHEN {sql_text.tipoff_parses('gameDate')} "
    f"THEN CAST(substr(gameDate, 1, 10) AS DATE) END AS day FROM ({sql_text.PLAYED}) b JOIN teams t "
    "ON t.city = b.playerteamCity), "
    "l AS (SELECT *, (SELECT max(snapshot_date) FROM rosters r WHERE r.team_id = p.team_id AND r.snapshot_date <= p.day) "
    "AS latest FROM p), "
    "f AS (SELECT l.*, EXISTS (SELECT 1 FROM rosters r WHERE r.team_id = l.team_id AND r.personId = l.personId "
    "AND r.snapshot_date = l.latest) AS found FROM l), "
    "g AS (SELECT personId, season, team_id, count(*) AS games, count(*) FILTER (found) AS listed_games, "
    "count(*) FILTER (latest IS NOT NULL AND NOT found) AS unlisted_games, count(*) FILTER (latest IS NULL) AS unknown_games "
    "FROM f GROUP BY ALL), "
    "s AS (SELECT personId, season, team_id, count(DISTINCT snapshot_date) AS snapshots FROM rosters GROUP BY ALL) "
    "SELECT personId, season, team_id, coalesce(games, 0) AS games, coalesce(listed_games, 0) AS listed_games, "
    "coalesce(unlisted_games, 0) AS unlisted_games, coalesce(unknown_games, 0) AS unknown_games, "
    "coalesce(snapshots, 0) AS snapshots FROM g FULL JOIN s USING (personId, season, team_id)"
)
