"""Every job of the library by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from refrain.plans import (
    artists,
    audio,
    biographies,
    contests,
    entrants,
    export,
    forecast,
    hosts,
    keywords,
    languages,
    merge,
    overlay,
    results,
    roster,
    scoreboards,
    similar,
    song_stats,
    songs,
    votes,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [songs, keywords, song_stats, languages, contests, entrants, votes, scoreboards,
            roster, audio, biographies, export, merge, hosts, overlay, results, artists, forecast, similar]

_HELPERS = {"load_songs", "load_song_facts", "published_rows", "overlaid_feed"}


def _public_jobs() -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and getattr(fn, "__module__", None) == module.__name__
                    and not name.startswith("_") and not name.endswith("_of") and name not in _HELPERS
                    and list(getattr(fn, "__annotations__", {}))[:2] == ["spark", "base"]):
                found[name] = fn
    return found


JOBS: dict[str, Job] = _public_jobs()
