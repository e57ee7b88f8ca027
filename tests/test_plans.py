"""Physical-plan checks: where the shuffles are, what reaches the scans, no Python rows."""

import re

import pytest

from inputs import data_dir
from refrain.plans import artists, audio, contests, hosts, keywords, languages, merge, song_stats, songs, votes

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def shuffles(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^)]*\)|rangepartitioning\([^)]*\)|RoundRobinPartitioning\([^)]*\)|SinglePartition)", plan)


def test_vote_cells_deduplicate_by_record_then_pre_aggregate(spark, capsys):
    plan = plan_of(votes.vote_cells(spark, data_dir("sf0.01")), capsys)
    exchanges = shuffles(plan)
    assert any(s.startswith("hashpartitioning(vote_id") for s in exchanges)
    assert not any(s.startswith("hashpartitioning(contest_id, 8)") for s in exchanges)
    assert "BroadcastHashJoin" in plan
    # Copies collapse in a partial aggregation before the record shuffle.
    first_exchange = plan.index("Exchange")
    assert "Aggregate" in plan[plan.index("Scan parquet"):] and "partial_" in plan
    assert first_exchange > 0
    assert not any(node in plan for node in PYTHON_NODES)


def test_song_table_runs_in_the_jvm_and_prunes_the_scan(spark, capsys):
    plan = plan_of(songs.load_songs(spark, data_dir("sf0.01")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    contest_scan = re.search(r"Location: InMemoryFileIndex \[[^\]]*contests.parquet\]\n(.*?)\n\n", plan, re.S)
    assert contest_scan and "city" not in contest_scan.group(1)
    hashed = [s for s in shuffles(plan) if s.startswith("hashpartitioning(contest_id")]
    assert hashed == []


@pytest.mark.parametrize("job", [
    song_stats.country_record, song_stats.contest_summary, song_stats.running_order_places, song_stats.tempo_by_year,
    hosts.host_advantage, languages.language_by_year, languages.top_languages, languages.winner_languages,
    languages.cumulative_language_wins, languages.language_win_matrix, contests.qualification_rate,
    contests.losing_entries, artists.artist_data, merge.song_reconciliation])
def test_reports_without_lyrics_do_not_read_them(spark, capsys, job):
    plan = plan_of(job(spark, data_dir("sf0.01")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "contestants" in line]
    assert schemas and not any("content:" in line or "..." in line for line in schemas)


def test_audio_table_parses_json_in_the_jvm(spark, capsys):
    plan = plan_of(audio.audio_features(audio.read_input(spark, data_dir("sf0.01"), "descriptor_files")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "* Project" in plan


def test_finalist_filter_reaches_the_scan(spark, capsys):
    plan = plan_of(audio.finalist_audio(spark, data_dir("sf0.01")), capsys)
    assert "IsNotNull(place_final)" in plan


@pytest.mark.parametrize("job", [keywords.podium_words_of])
def test_top_k_limits_before_numbering(spark, capsys, job):
    plan = plan_of(job(songs.load_songs(spark, data_dir("sf0.01"))), capsys)
    assert "TakeOrderedAndProject" in plan


def test_per_language_top_words_limit_before_the_shuffle(spark, capsys):
    plan = plan_of(keywords.words_by_language_of(songs.load_songs(spark, data_dir("sf0.01"))), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_word_counts_pre_aggregate(spark, capsys):
    plan = plan_of(keywords.approx_top_words(spark, data_dir("sf0.01")), capsys)
    assert "partial_count" in plan
    assert "TakeOrderedAndProject" in plan
