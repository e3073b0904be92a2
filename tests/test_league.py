"""Tests for league cleaning, archiving and ratings on handwritten feeds. The malformed payloads are synthetic."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyard.league import cleaning, jobs, polls, queries
from tallyard.league.ingest import Ingest
from tallyard.league.live import MatchChanges
from tallyard.league.ratings import colley_ratings
from tallyard.plans.league_refresh import LeagueRefresh
from tallyard.sources.json_files import stream_documents
from tallyard.sources.tables import Table
from tallyard.streaming.schedule import ONCE
from tests.building import DAY, at, make_df, make_poll, record
from tests.comparing import assert_same_rows, collect_rows

ABSENT = object()


def match(match_id=1, **overrides):
    teams = {"homeTeam": {"id": 1, "name": "Ash"}, "awayTeam": {"id": 2, "name": "Elm"}}
    fields = {
        "id": match_id,
        "utcDate": "2024-09-01T12:00:00Z",
        "status": "FINISHED",
        **teams,
        **overrides,
    }
    return {name: value for name, value in fields.items() if value is not ABSENT}


def standings(*team_names, points=3, table_type="TOTAL", filters=None):
    stats = dict.fromkeys(cleaning.STAT_FIELDS, 0) | {"points": points}
    table = [
        {"position": n, "team": {"id": n, "name": name}, **stats}
        for n, name in enumerate(team_names, start=1)
    ]
    return {
        "filters": filters or {},
        "standings": [{"type": table_type, "table": table}, {"type": None}],
    }


def run_clean_matches(spark, *matches):
    return cleaning.clean_matches(
        make_df(
            spark, "league_payloads", [make_poll("matches", 0, {"matches": matches})]
        )
    )


def test_scores_are_parsed_leniently(spark):
    scores = [
        (None, 0),
        ("x", 0),
        ("2.7", 0),
        ("3", 3),
        (2.7, 2),
        (-2.7, -2),
        (True, 1),
        (False, 0),
        ([1], 0),
    ]
    matches = [
        match(score={"fullTime": {"home": raw_score}}) for raw_score, _ in scores
    ]
    assert collect_rows(
        run_clean_matches(spark, *matches), "home_score", "away_score", "problem"
    ) == [(n, 0, None) for _, n in scores]


def test_missing_optional_fields_get_defaults_and_invalid_fields_are_rejected(spark):
    accepted = [
        match(homeTeam=ABSENT, status="live"),
        match(homeTeam={}, status="", matchday=None),
    ]
    expected = [("Unknown", "LIVE", None), ("Unknown", "UNKNOWN", None)]
    assert (
        collect_rows(
            run_clean_matches(spark, *accepted), "home_team", "status", "problem"
        )
        == expected
    )
    rejected = {
        "id is not a non-zero integer": [match(0), match("1"), match(ABSENT), None, 7],
        "utcDate is not a string": [match(utcDate=None)],
        "status is not a string": [match(status=ABSENT)],
        "matchday is not an integer": [match(matchday="3")],
        "a team name is not a string": [match(awayTeam={"name": None})],
        "homeTeam is not an object": [match(homeTeam=None)],
        "score is not an object": [match(score=None)],
        "score.fullTime is not an object": [match(score={"fullTime": []})],
    }
    reasons = collect_rows(
        run_clean_matches(
            spark, *[doc for group in rejected.values() for doc in group]
        ),
        "problem",
    )
    assert reasons == [(reason,) for reason, group in rejected.items() for _ in group]


def test_ingest_publishes_valid_matches_and_reports_rejects(spark, data, out):
    bodies = [
        {"matches": [match(2**40), match(0)]},
        {"matches": []},
        {"message": "slow down"},
        '{"matches": [',
        None,
    ]
    data.land(
        "league_payloads",
        [make_poll("matches", n, body) for n, body in enumerate(bodies)],
    )
    assert collect_rows(jobs.match_ingest(spark, data.path, out), "match_id") == [
        (2**40,)
    ]
    ingest = Ingest(spark, out)
    assert collect_rows(ingest.matches.table.read(), "topic", "msg_key") == [
        ("matches", str(2**40).encode())
    ]
    expected = [
        ("id is not a non-zero integer", 1),
        ("the payload has no list of matches", 1),
        ("the payload is not a JSON object", 2),
    ]
    assert_same_rows(
        collect_rows(ingest.rejected_matches.read().groupBy("problem").count()),
        expected,
    )
    assert_same_rows(
        collect_rows(queries.reject_reasons(spark, data.path), "problem", "rejects"),
        expected,
    )


def test_standings_are_published_when_cleaned_rows_change(spark, data, out):
    batch1 = [
        standings("\tAsh ", "", " ", table_type="home"),
        standings("Ash", points="3"),
        standings("Ash", "", "  "),
    ]
    data.land(
        "league_payloads",
        [make_poll("standings", 10 + n, body) for n, body in enumerate(batch1)],
    )
    jobs.standings_ingest(spark, data.path, out)
    batch2 = {
        1: standings("Late"),
        20: batch1[2],
        21: standings(filters={"season": "2023"}),
        22: batch1[2],
    }
    data.land(
        "league_payloads",
        [make_poll("standings", seconds, body) for seconds, body in batch2.items()],
    )
    published_df = jobs.standings_ingest(spark, data.path, out).drop(
        "poll_id", "competition_code"
    )
    expected = [
        (at(10), 2024, "HOME", 3, 9, "Ash|Unknown Team|"),
        (at(21), 2023, "TOTAL", 0, 0, ""),
        (at(22), 2024, "TOTAL", 3, 9, "Ash|Unknown Team|"),
    ]
    assert_same_rows(collect_rows(published_df), expected)
    rejected = dict(
        collect_rows(
            Ingest(spark, out).rejected_standings.read(),
            "ingestion_timestamp",
            "problem",
        )
    )
    assert rejected == {
        at(11): "a team row is incomplete",
        at(1): "it landed after a newer poll of its competition",
    }


def test_filters_matches_by_competition_season_and_status(spark):
    body = {"matches": [match(1, status="finished"), match(2, status="LIVE"), match(0)]}
    raw_df = make_df(
        spark,
        "league_payloads",
        [make_poll("matches", 0, body, competition_code="R1", season_year=2020)],
    )
    assert polls.filter_matches(raw_df).isEmpty()
    assert collect_rows(polls.filter_matches(raw_df, ["R1"], 2020), "match_id") == [
        (1,)
    ]
    assert collect_rows(polls.filter_matches(raw_df, ["R1"], 2020, ""), "match_id") == [
        (1,),
        (2,),
    ]


def test_archive_stores_all_valid_json_and_load_skips_uncommitted_files(
    spark, data, out, tmp_path
):
    values = [b'{"id": 1,\n "name": "a\\nb"}', b"42", b"{", None]
    data.land(
        "league_log",
        [
            *[record("Old_Matches", 1, value) for value in values],
            record("STANDINGS", DAY, b""),
        ],
    )
    expected = [
        ("raw/matches/year=2025/month=03/day=10", 2, 2),
        ("raw/standings/year=2025/month=03/day=11", 0, 1),
    ]
    assert_same_rows(
        collect_rows(
            jobs.archive_stream(spark, data.path, out), "folder", "documents", "skipped"
        ),
        expected,
    )
    partition_dir = Path(out, expected[0][0])
    lines = [
        line
        for file in partition_dir.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    assert [json.loads(line) for line in sorted(lines)] == [
        42,
        {"id": 1, "name": "a\nb"},
    ]
    (partition_dir / "part-of-a-failed-task.txt").write_text('{"id": 1}\n')
    (partition_dir / "added-by-hand.json").write_text('[{"id": 2}]')
    summary_df = jobs.archive_load(spark, out, str(tmp_path / "warehouse"))
    assert collect_rows(summary_df, "kind", "documents", "match_ids") == [
        ("matches", 2, 2)
    ]


def test_archive_load_ingests_json_and_jsonl_files_exactly_once(spark, tmp_path, out):
    def load_and_count():
        return collect_rows(jobs.archive_load(spark, str(tmp_path), out), "documents")

    partition_dir = tmp_path / "raw" / "matches" / "year=2025" / "month=03" / "day=10"
    partition_dir.mkdir(parents=True)
    (partition_dir / "array.json").write_text(
        json.dumps([{"id": 1}, {"id": 1}, 5], indent=2)
    )
    (partition_dir / "broken.json").write_bytes(b"<html>\xff")
    assert load_and_count() == [(2,)]
    (partition_dir / "lines.json").write_text('{"id": 2}\r\n{"id": \n{"id": 3}\n')
    (partition_dir / "lines.jsonl").write_text('{"id": 4}\n')
    (partition_dir / "single.json").write_text(json.dumps({"id": 5}, indent=2))
    assert load_and_count() == load_and_count() == [(6,)]


def test_array_exceeding_variant_size_limit_is_fully_loaded(spark, tmp_path, out):
    matches_dir = tmp_path / "raw" / "matches"
    matches_dir.mkdir(parents=True)
    (matches_dir / "large.json").write_text(
        json.dumps([{"id": n, "note": "x" * 1024**2} for n in range(130)], indent=1)
    )
    assert collect_rows(
        jobs.archive_load(spark, str(tmp_path), out), "documents", "match_ids"
    ) == [(130, 130)]


@pytest.mark.parametrize("note_bytes", [1, 1024**2])
def test_json_parsing_is_independent_of_file_size(spark, tmp_path, out, note_bytes):
    def make_documents(code):
        return [
            json.dumps({"id": n, "competition_code": code, "note": "x" * note_bytes})
            for n in range(20)
        ]

    matches_dir = tmp_path / "raw" / "matches"
    (matches_dir / "layout=array").mkdir(parents=True)
    (matches_dir / "text_after_an_array.json").write_text(
        "\n".join(["[1]", *make_documents("after")])
    )
    (matches_dir / "layout=array" / "part.txt").write_text(
        "[" + ",\n".join(make_documents("array")) + "]\n"
    )
    summary_df = jobs.archive_load(spark, str(tmp_path), out)
    assert dict(collect_rows(summary_df, "competition_code", "documents")) == {
        "after": 20,
        "array": 20,
    }


def test_jsonl_files_are_only_read_line_by_line(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "lines.jsonl").write_text("{}\n" * 5)
    (tmp_path / "in" / "array.json").write_text("[{},\n{}]")
    query = (
        ONCE.writer(stream_documents(spark, str(tmp_path / "in")), out, 0)
        .format("noop")
        .start()
    )
    query.awaitTermination()
    assert sorted(source.numInputRows for source in query.lastProgress.sources) == [
        1,
        5,
    ]


def test_null_and_duplicate_match_ids_fail_data_quality_checks(spark, data, out):
    data.land(
        "league_log",
        [
            record("matches", 0, {"id": match_id, "status": "FINISHED"})
            for match_id in (1, 1, None)
        ],
    )
    jobs.warehouse_build(spark, data.path, out)
    failures = dict(
        collect_rows(
            Table(spark, f"{out}/test_results").read(), "check_name", "failures"
        )
    )
    assert failures == {
        "match_id_not_null": 1,
        "match_id_unique": 1,
        "games_add_up": 0,
        "one_fact_per_match": 0,
    }


def test_scheduled_refresh_logs_changes_and_recovers_from_failure(
    spark, data, out, monkeypatch
):
    def make_update(day, match_id, status, goals, ingested=None):
        scores = {"home_team": "Ash", "home_score": goals, "away_score": 0}
        document = {
            "id": match_id,
            "status": status,
            "ingestion_timestamp": at(ingested or day),
            **scores,
        }
        return record("matches", day * DAY, document)

    leader = {"team_id": 7, "team_name": "Ash", "position": 1}
    table = {"competition_code": "PL", "season_year": 2025, "table": [leader]}
    initial = [make_update(5, match_id, "FINISHED", 1) for match_id in (1, 2, 3)] + [
        record("STANDINGS", DAY, table)
    ]
    updates = [
        make_update(30, 1, "FINISHED", 4),
        make_update(30, 2, "POSTPONED", 0),
        make_update(30, 3, "FINISHED", 9, ingested=1),
    ]
    data.land(
        "league_log",
        [
            *initial,
            *updates,
            make_update(30, 4, "FINISHED", 2),
            record("STANDINGS", 30 * DAY, table),
        ],
    )
    assert (
        jobs.scheduled_refresh(spark, data.path, out, until="2025-06-30").count() == 1
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(
            LeagueRefresh, "_fact_changes", Mock(side_effect=OSError("stopped"))
        )
        jobs.scheduled_refresh(spark, data.path, out)
    runs_df = jobs.scheduled_refresh(spark, data.path, out).drop("run_date")
    assert collect_rows(runs_df) == [(4, 3, 0, 0, 3, 3, 1), (5, 1, 1, 1, 3, 7, 0)]
    warehouse = LeagueRefresh(spark, f"{out}/scheduled").warehouse
    assert collect_rows(
        warehouse.table("mart_team_performance").read(), "team", "total_matches"
    ) == [("Ash", 3)]
    assert collect_rows(
        warehouse.table("mart_league_standings").read(), "league_status"
    ) == [("League Leader",)]


def test_json_path_profile_matches_reference_implementation(spark, sample_data, data):
    def walk(value, path="$"):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            bool: "boolean",
            type(None): "null",
        }
        yield path, json_types.get(type(value), "number")
        for name, member in value.items() if isinstance(value, dict) else ():
            yield from walk(member, f"{path}.{name}")
        for element in value if isinstance(value, list) else ():
            yield from walk(element, f"{path}[]")

    payloads, log = (
        pq.read_table(sample_data / "sf0.001" / f"league_{name}.parquet")
        for name in ("payloads", "log")
    )
    edge_cases = [
        {},
        {"a.b": True, "a": {"b": "1"}, "": [[], [[{"é\n": None}]], 10**40, 1e300, {}]},
    ]
    records = [
        *log.to_pylist(),
        *(record("other", n, document) for n, document in enumerate(edge_cases)),
    ]
    data.land("league_payloads", payloads)
    data.land("league_log", records)
    raw_documents = [
        ("payloads", row["endpoint"], row["fetched_at"], row["payload"])
        for row in payloads.to_pylist()
    ]
    raw_documents += [
        ("log", row["topic"], row["arrived_at"], row["msg_value"]) for row in records
    ]
    occurrences_by_path = defaultdict(list)
    for source, feed, timestamp, text in raw_documents:
        with suppress(TypeError, ValueError):
            document = json.loads(text)
            for path_and_type, count in Counter(
                walk(document) if isinstance(document, dict) else ()
            ).items():
                occurrences_by_path[source, feed, *path_and_type].append(
                    (count, timestamp)
                )
    expected = []
    for key, occurrences in occurrences_by_path.items():
        counts, timestamps = zip(*occurrences)
        coverage = len(occurrences) / len(occurrences_by_path[*key[:2], "$", "object"])
        expected.append(
            (
                *key,
                sum(counts),
                len(occurrences),
                coverage,
                min(timestamps),
                max(timestamps),
            )
        )
    assert_same_rows(collect_rows(queries.path_profile(spark, data.path)), expected)


def test_fractional_value_does_not_widen_stored_integers_to_decimal(
    spark, tmp_path, out
):
    matches_dir = tmp_path / "raw" / "matches"
    matches_dir.mkdir(parents=True)
    (matches_dir / "lines.jsonl").write_text('{"id": 1}\n{"id": 2.5}\n{"id": 3}\n')
    assert collect_rows(
        jobs.archive_load(spark, str(tmp_path), out), "documents", "match_ids"
    ) == [(3, 2)]


def test_renamed_team_keeps_surrogate_key(spark, data):
    teams = [
        {"team_id": 7, "team_name": "Ash"},
        {"team_id": 7, "team_name": "Ash United"},
        {"team_name": "Elm"},
    ]
    data.land(
        "league_log",
        [record("STANDINGS", 0, {"competition_code": "PL", "table": teams})],
    )
    assert queries.dim_teams(spark, data.path).count() == 3
    keys = collect_rows(
        queries.dim_teams(spark, data.path, identified_only=True), "team_pk"
    )
    assert keys == [(hashlib.md5(b"7-PL").hexdigest(),)] * 2


def test_dimension_rows_share_created_at_timestamp(spark, data):
    teams = [{"team_id": 7, "team_name": "Ash"}, {"team_id": 8, "team_name": "Elm"}]
    data.land(
        "league_log",
        [record("STANDINGS", 0, {"competition_code": "PL", "table": teams})],
    )
    (first,), (second,) = collect_rows(
        queries.dim_teams(spark, data.path, stamped=True), "created_at"
    )
    assert first is not None and first == second


def test_stale_updates_are_not_applied_after_restart(spark, data, tmp_path):
    def make_update(arrival, ingestion, goals):
        return record(
            "matches",
            arrival,
            {"id": 1, "home_score": goals, "ingestion_timestamp": at(ingestion)},
        )

    batches = (
        [make_update(1, 10, 0), make_update(2, 20, 1)],
        [make_update(3, 15, 9), make_update(4, 20, 1)],
        [make_update(5, 30, 0), make_update(6, 5, 7)],
    )
    for batch in batches:
        data.land("league_log", batch)
        changes_df = jobs.match_changes_stream(
            spark, data.path, str(tmp_path / "changes")
        )
        current_df = jobs.match_upsert(spark, data.path, str(tmp_path / "current"))
    assert sorted(collect_rows(changes_df, "ingested_at", "home_score")) == [
        (at(10), 0),
        (at(20), 1),
        (at(30), 0),
    ]
    assert collect_rows(current_df, "ingested_at", "home_score") == [(at(30), 0)]
    assert sorted(
        collect_rows(
            MatchChanges(spark, str(tmp_path / "changes")).stale.read(), "home_score"
        )
    ) == [(7,), (9,)]


@pytest.mark.parametrize("most_teams_per_task", [3, 1000])
def test_ratings_satisfy_colley_equations_with_both_solvers(spark, most_teams_per_task):
    rng = random.Random(9)
    games = [
        ("big", *rng.sample("ABCDEF", 2), rng.randrange(3), rng.randrange(3))
        for _ in range(40)
    ]
    games.append(("small", "A", "B", 1, 0))
    schema = "league_code string, home_team string, away_team string, home_score int, away_score int"
    matches_df = spark.createDataFrame(
        [*games, ("small", "C", "C", 1, 0)], schema
    ).selectExpr("*", "2024 as season_year", "null as match_id", "null as match_date")
    result = collect_rows(
        colley_ratings(matches_df, most_teams_per_task).drop("season_year")
    )
    ratings = {(league, team): rating for league, team, *_, rating in result}
    games_by_team = defaultdict(list)
    for league, home, away, home_score, away_score in games:
        games_by_team[league, home].append((away, home_score - away_score))
        games_by_team[league, away].append((home, away_score - home_score))
    assert ratings.keys() == games_by_team.keys()
    for league, team, count, wins, losses, rating in result:
        opponents, margins = zip(*games_by_team[league, team])
        assert (count, wins, losses) == (
            len(margins),
            sum(m > 0 for m in margins),
            sum(m < 0 for m in margins),
        )
        opponent_rating_sum = sum(ratings[league, opponent] for opponent in opponents)
        assert (2 + count) * rating == pytest.approx(
            1 + (wins - losses) / 2 + opponent_rating_sum, abs=1e-9
        )
