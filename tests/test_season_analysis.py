"""Completed game results, absences, playoff odds and similar seasons against direct computations.

All teams, players and figures that a test lists are made up for it.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from courtside.plans import completion, player_impact, similar_players
from courtside.sources import raw
from tests.compare import assert_same, duck


def test_each_rule_of_filling(spark):
    day = dt.datetime(2021, 1, 1)
    games = spark.createDataFrame([], raw.GAMES_SCHEMA)
    given = {"season_id": 22020, "team_name_home": "Old Elms", "wl_home": None, "pts_home": 90.0, "ast_home": None}
    rows = [{"game_id": 22000000000001, "loaded_at": day} | given, {"game_id": 22000000000002, "loaded_at": day}]
    games = games.union(spark.createDataFrame([tuple(r.get(c) for c in games.columns) for r in rows], games.schema))
    sides = [
        (22000000000001, True, "Elmton", "2020-12-01T22:30:00-08:00", 95, 20),
        (22000000000001, False, "Oakville", "2020-12-01T22:30:00-08:00", 88, 21),
        (42000000000007, True, "Elmton", "bad", 100, None),
        (42000000000007, False, "Oakville", "2021-05-01T19:00:00-05:00", 100, 30),
    ]
    names = ("gameId", "home", "playerteamCity", "gameDate", "points", "assists")
    lines = [dict(zip(names, s)) | {"personId": 0, "playerteamName": "Trees", "loaded_at": day} for s in sides]
    lines.append({"gameId": 32000000000009, "personId": 5, "home": True, "points": 3, "loaded_at": day})
    box = spark.createDataFrame([tuple(r.get(c) for c in raw.BOX_SCORES_SCHEMA.names) for r in lines], raw.BOX_SCORES_SCHEMA)
    teams = spark.createDataFrame([("Elmton", "ELM")], "city string, abbreviation string")
    found = {r.game_id: r for r in completion.complete_games(games, box, teams).collect()}
    known, empty, missed, bare = (found[k] for k in sorted(found, key=lambda k: (k // 10**13 == 3, k)))
    assert (known.pts_home, known.ast_home, known.pts_away, known.filled_metrics) == (90.0, 20.0, 88.0, 3)
    assert (known.team_name_home, known.team_name_away, known.wl_home, known.wl_away) == ("Old Elms", "Oakville Trees", "W", "L")
    assert (known.game_date, known.season_type) == ("2020-12-01 00:00:00", "Regular Season")
    assert (empty.season_id, empty.wl_home, empty.filled_metrics) == (22020, None, 0)
    assert (missed.season_id, missed.season_type, missed.game_date) == (42020, "Playoffs", "2021-05-01 00:00:00")
    assert (missed.wl_home, missed.team_abbreviation_home, missed.team_abbreviation_away) == (None, "ELM", None)
    assert (bare.season_id, bare.season_type, bare.filled_metrics) == (32020, None, 0)


def test_absences_match_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        assert_same(player_impact.player_absence_impact(spark, folder), player_impact.PLAYER_ABSENCE_IMPACT_SQL, folder)


def test_traded_player_and_missed_game(spark):
    day, rows = dt.datetime(2021, 1, 1), []
    # player 7 is with Elmton in games 1 and 3, misses game 2, and joins Oakville for game 4
    for game, home, away, scores, plays in [
        (1, "Elmton", "Yewford", (100, 90), True),
        (2, "Yewford", "Elmton", (80, 95), None),
        (3, "Elmton", "Yewford", (70, None), True),
        (4, "Elmton", "Oakville", (99, 90), False),
    ]:
        tip = f"2020-12-0{game}T19:00:00-05:00"
        for at_home, city, own in ((True, home, scores[0]), (False, away, scores[1])):
            won = own is not None and own == max(s for s in scores if s is not None)
            people = [0, 7] if plays is at_home else [0]
            for person in people:
                line = {"gameId": 22000000000000 + game, "personId": person, "home": at_home, "win": won, "gameDate": tip}
                line |= {"playerteamCity": city, "playerteamName": "Trees", "points": own if person == 0 else 4, "loaded_at": day}
                rows.append(tuple(line.get(c) for c in raw.BOX_SCORES_SCHEMA.names))
    box = spark.createDataFrame(rows, raw.BOX_SCORES_SCHEMA)
    assert sorted(map(tuple, player_impact.with_and_without(box).collect())) == [
        (7, 2020, "Elmton Trees", 2, 2, 10.0, 1, 1, 15.0),
        (7, 2020, "Oakville Trees", 1, 0, -9.0, 0, 0, None),
    ]


@pytest.mark.parametrize("leaf_rows", [100, 4096], ids=["many boxes", "one box"])
def test_nearest_others_against_all_distances(spark, leaf_rows):
    chance = np.random.default_rng(5)
    points = np.round(chance.normal(0, 1, (1500, 8)) * chance.choice([0.3, 2.0], (1500, 1)), 1)
    people = np.arange(1500) // 4
    rows = [(int(p), 2000 + k % 4, v.tolist()) for k, (p, v) in enumerate(zip(people, points))]
    table = spark.createDataFrame(rows, "personId long, season int, rates array<double>")
    found = similar_players.nearest_others(table, leaf_rows=leaf_rows).collect()
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(2))
    place = {(p, s): k for k, (p, s, _) in enumerate(rows)}
    assert len(found) == len({(r.personId, r.season, r.similar_personId, r.similar_season) for r in found}) == 7500
    for r in found:
        assert r.personId != r.similar_personId
        assert r.distance == pytest.approx(apart[place[r.personId, r.season], place[r.similar_personId, r.similar_season]])
    apart[people[:, None] == people] = np.inf
    assert sum(r.distance for r in found) <= 1.05 * np.sort(apart, axis=1)[:, :5].sum()


def test_similar_seasons_of_the_feed(spark, odd_dir):
    found = similar_players.similar_player_seasons(spark, odd_dir)
    assert found.groupBy("personId", "season").count().where("count = 5").count() > 0


SHARES = """
    SELECT g.season_id, g.game_id, b.personId, b.numMinutes AS minutes, g.pts_home - g.pts_away AS margin,
           b.numMinutes / (g.game_minutes / 5) * (CASE WHEN b.home THEN 1 ELSE -1 END) AS x, b.home
    FROM (SELECT * FROM games_detail QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY loaded_at DESC) = 1) g
    JOIN (SELECT * FROM player_statistics
          QUALIFY row_number() OVER (PARTITION BY gameId, personId, home ORDER BY loaded_at DESC) = 1) b ON gameId = game_id
    WHERE season_id // 10000 = 2 AND personId <> 0 AND numMinutes > 0 AND pts_home + pts_away IS NOT NULL
    QUALIFY count(DISTINCT b.home) OVER (PARTITION BY game_id) = 2
"""


def test_impact_against_a_direct_solution(spark, odd_dir):
    found = player_impact.player_impact_ratings(spark, odd_dir).toPandas().set_index(["season_id", "personId"])
    shares = duck(odd_dir).execute(SHARES).df()
    seen = 0
    for season, rows in shares.groupby("season_id"):
        matrix = rows.pivot_table(index="game_id", columns="personId", values="x", aggfunc="sum", fill_value=0.0)
        target = rows.groupby("game_id").margin.first().loc[matrix.index].to_numpy()
        full = np.column_stack([matrix.to_numpy(), np.ones(len(matrix))])
        want = np.linalg.solve(full.T @ full + np.diag([10.0] * matrix.shape[1] + [0.0]), full.T @ target)[:-1]
        own = found.loc[season].loc[matrix.columns]
        assert abs(own.impact.to_numpy() - want).max() < 0.01
        assert (own.games == rows.groupby("personId").game_id.nunique()).all()
        assert own.minutes.to_numpy() == pytest.approx(rows.groupby("personId").minutes.sum().to_numpy())
        seen += len(own)
    assert seen == len(found) > 0


def test_stored_entries_are_not_shuffled_again(spark, scratch):
    rows = spark.range(300).selectExpr("id % 7 AS game_id", "id AS personId", "1.0D AS x")
    stored = player_impact.dealt_by(rows, "game_id")
    sums = spark.range(7).selectExpr("id AS game_id", "2.0D AS t").hint("shuffle_merge")
    joined = stored.join(sums, "game_id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.selectExpr("sum(x * t)").first()[0] == 600
