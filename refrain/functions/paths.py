"""Media file names: cleaning, building and parsing ``<year>/<country>_<song>_<performer>``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from names before they become file names: \ / * ? : " < > |
UNSAFE_NAME_CHARACTERS = r'[\\/*?:"<>|]'


def clean_name(name: Column) -> Column:
    """Delete the characters a file name cannot hold; NULL stays NULL."""
    return F.regexp_replace(name, UNSAFE_NAME_CHARACTERS, "")


def media_path(year: Column, country: Column, song: Column, performer: Column,
               root: str = "audio", extension: str = ".mp3") -> Column:
    """``<root>/<year>/<country>_<song>_<performer><extension>``; NULL parts count as ''."""
    def part(c: Column) -> Column:
        return F.coalesce(clean_name(c), F.lit(""))

    return F.concat(
        F.lit(f"{root}/"), F.coalesce(year.cast("string"), F.lit("")), F.lit("/"),
        part(country), F.lit("_"), part(song), F.lit("_"), part(performer), F.lit(extension),
    )


def swap_extension(path: Column, old: str, new: str) -> Column:
    """Replace a final ``old`` extension with ``new`` (other paths are unchanged)."""
    return F.regexp_replace(path, f"{old.replace('.', '[.]')}$", new)


def year_segment(path: Column) -> Column:
    """The second '/'-separated segment as an integer when it is all digits."""
    segment = F.get(F.split(path, "/"), 1)
    return F.when(segment.rlike("^[0-9]+$"), segment.try_cast("int"))


def name_fields(path: Column) -> list[Column]:
    """country, song, performer: the first three '_' parts of the file stem."""
    stem = F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"(?<=.)[.][^.]*$", "")
    parts = F.split(stem, "_")
    return [F.get(parts, i) for i in range(3)]


def path_below(root: str, uri: Column) -> Column:
    """The path relative to ``root`` of a file's encoded URI; a plus sign stays one."""
    store = "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?"
    folder = re.sub("/+", "/", re.sub(store, "", root)).rstrip("/")
    path = F.url_decode(F.regexp_replace(F.regexp_replace(uri, store, ""), "[+]", "%2B"))
    return F.substring(path, len(folder) + 2, 1 << 30)
