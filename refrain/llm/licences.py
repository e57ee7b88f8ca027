"""Licences of files in a source tree: notices matched to templates, then inherited.

A file's header, its paragraphs and lines that speak of a licence, and the whole text of a
licence file are compared with full licence texts, standard headers and short notices by
the cosine of their TF-IDF vectors; word weights come from all such passages of the corpus.
An SPDX tag names its licence itself. A file without a notice of its own takes the licence
of the nearest directory above it that has a licence file with one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrain.llm.tables import saved


def _gnu(name: str, title: str, version: str, date: str) -> list[str]:
    """Notices of a GNU licence: title, one line, and the standard header with either ending."""
    grant = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
             f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
    warranty = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.")
    copy = f"You should have received a copy of the {name} along with this program"
    return [f"{title} Version {version}, {date}", f"This work is licensed under the {name}, version {version}.", grant,
            f"{grant} {warranty} {copy}. If not, see <https://www.gnu.org/licenses/>.",
            f"{grant} {warranty} {copy}; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."]


def _commons(name: str, short: str) -> list[str]:
    """Notices of a Creative Commons licence."""
    return [f"Licensed under {short} 4.0.", f"Creative Commons {name} 4.0 International Public License",
            f"This work is licensed under a Creative Commons {name} 4.0 International License."]


# Titles, short notices and standard headers, by SPDX identifier; ``licence_texts`` has the full texts.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "MIT License", "The MIT License (MIT)",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the \"License\");",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
                   "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
                   "for the specific language governing permissions and limitations under the License."],
    "GPL-2.0": _gnu("GNU General Public License", "GNU GENERAL PUBLIC LICENSE", "2", "June 1991"),
    "GPL-3.0": _gnu("GNU General Public License", "GNU GENERAL PUBLIC LICENSE", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("GNU Lesser General Public License", "GNU LESSER GENERAL PUBLIC LICENSE", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("GNU Lesser General Public License", "GNU LESSER GENERAL PUBLIC LICENSE", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("GNU Affero General Public License", "GNU AFFERO GENERAL PUBLIC LICENSE", "3", "19 November 2007"),
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "BSD 3-Clause License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY-4.0": _commons("Attribution", "CC BY"),
    "CC-BY-SA-4.0": _commons("Attribution-ShareAlike", "CC BY-SA"),
    "CC-BY-NC-4.0": _commons("Attribution-NonCommercial", "CC BY-NC"),
}
for _file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
    TEMPLATES[_file.stem].append(_file.read_text())
# A passage is a possible notice if it matches this; every template does.
NOTICE = r"(?i)licen[cs]e|permission is hereby granted|redistribution and use in source"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([-.][\w.-]+)?$"
TERM = r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*"
LEAST_COSINE = 0.7
# The licence expression of an SPDX tag, and endings that tell which versions apply.
_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)", re.I)
_VERSIONS = re.compile(r"-only\b|-or-later\b|\+")
_MARK = re.compile(r"^\s*(?:#+|//+[!/]?|/\*+|\*+/?|--+|;+|%+|<!--+|\"{3}|'{3}|\.\.(?=\s)|dnl\b|rem\b)", re.I)
_LONG_COMMENTS = {"/*": "*/", "<!--": "-->", '"""': '"""', "'''": "'''"}


def _header_lines(lines: list[str]) -> int:
    """How many lines of comments and blank lines a text begins with."""
    end = None
    for k, line in enumerate(lines):
        line = line.strip()
        if end is None:
            if line and not _MARK.match(line):
                return k
            opening = next((mark for mark in _LONG_COMMENTS if line.startswith(mark)), None)
            if opening and _LONG_COMMENTS[opening] not in line[len(opening):]:
                end = _LONG_COMMENTS[opening]
        elif end in line:
            end = None
    return len(lines)


def passages(text: str, whole: bool) -> tuple[set[str], set[str]]:
    """Possible notices of a text, without comment marks, and the licences that SPDX tags name.

    Notices are the header, paragraphs and single lines; with ``whole``, also the whole text.
    """
    raw = text.splitlines()
    lines = [_MARK.sub("", line).strip() for line in raw]
    found = {"\n".join(lines[:_header_lines(raw)]), *lines}
    found.update(part.strip() for part in re.split(r"\n{2,}", "\n".join(lines)))
    if whole:
        found.add("\n".join(lines))
    tags = {_VERSIONS.sub("", " ".join(tag.split())) for tag in _TAG.findall(text)}
    return {part for part in found if re.search(NOTICE, part)}, tags


def _passages(files: DataFrame) -> DataFrame:
    """``id, path, line, tag``: a row for every possible notice, and one for every SPDX tag."""
    kind = files.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts, named = [], [], []
            for k, (path, text) in enumerate(zip(batch.column("path").to_pylist(), batch.column("text").to_pylist())):
                found, tags = passages(text, bool(re.match(LICENCE_FILE, (path or "").split("/")[-1])))
                at += [k] * (len(found) + len(tags))
                parts += [*sorted(found), *[None] * len(tags)]
                named += [*[None] * len(found), *sorted(tags)]
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("path").take(rows), pa.array(parts, pa.string()),
                 pa.array(named, pa.string())], ["id", "path", "line", "tag"])
    return files.where(F.regexp_like("text", F.lit(NOTICE))).mapInArrow(run, f"id {kind}, path string, line string, tag string")


def _terms(text: str) -> F.Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def scan(files: DataFrame, id: str = "id", path: str = "path", text: str = "text",
         templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``id, path, licence, cosine, found_in`` for every file.

    ``found_in`` is the path of the file itself, or the directory whose licence file
    applies; all three are NULL where no notice covers the file. Of several notices the
    most similar counts, on a tie the first licence by name. NULL texts have no notice,
    files without a path inherit nothing, repeated rows stay.
    """
    spark = files.sparkSession
    rows = files.select(F.col(id).alias("id"), F.col(path).cast("string").alias("path"),
                        F.col(text).cast("string").alias("text"))
    found = saved(_passages(rows), "notices")
    # From here on a hash stands for a notice's text, and a number for a template's.
    lines = found.where("line IS NOT NULL").select("id", "path", F.xxhash64("line").alias("line"), F.col("line").alias("words"))
    # Equal notices are compared once, however many files carry them.
    notices = saved(lines.groupBy("line").agg(F.count("*").alias("n"), F.first("words").alias("words"))
                    .select("line", "n", _terms("words").alias("terms")), "lines")
    wordings = [(licence, text) for licence, texts in templates.items() for text in texts]
    wordings = spark.createDataFrame([(licence, k, re.findall(TERM, text.lower())) for k, (licence, text) in enumerate(wordings)],
                                     "licence string, wording int, terms array<string>")
    total = notices.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    seen = notices.select("n", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.sum("n").alias("n"))
    weight = F.log((F.col("total") + 2) / (F.coalesce("n", F.lit(0)) + 1)) + 1
    weights = saved(wordings.select(F.explode("terms").alias("term")).distinct().join(seen, "term", "full")
                    .join(F.broadcast(total)).select("term", weight.alias("weight")), "weights")

    def vectors(texts: DataFrame, *keys: str) -> DataFrame:
        times = texts.select(*keys, F.explode("terms").alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("times"))
        return times.join(weights, "term").select(*keys, "term", (F.col("times") * F.col("weight")).alias("weight"))

    length = F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias
    known = vectors(wordings, "licence", "wording")
    norms = known.groupBy("wording").agg(length("wording_length"))
    # The templates are a short list, so they can go to every task.
    known = F.broadcast(known.join(norms, "wording").withColumnRenamed("weight", "known_weight"))
    own = vectors(notices, "line")
    alike = (own.join(known, "term").groupBy("line", "licence", "wording", "wording_length")
             .agg(F.sum(F.col("weight") * F.col("known_weight")).alias("dot"))
             .join(own.groupBy("line").agg(length("line_length")), "line")
             .withColumn("cosine", F.col("dot") / (F.col("line_length") * F.col("wording_length")))
             .where(F.col("cosine") >= LEAST_COSINE))
    best = lambda df, *keys: df.groupBy(*keys).agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("b"))
    matched = saved(best(alike, "line").select("line", F.col("b.licence").alias("licence"), (-F.col("b.far")).alias("cosine")), "matched")
    tagged = found.where("tag IS NOT NULL").select("id", "path", F.col("tag").alias("licence"), F.lit(1.0).alias("cosine"))
    alike = lines.drop("words").join(matched, "line").select("id", "path", "licence", F.least("cosine", F.lit(1.0)).alias("cosine"))
    # A tag counts more than any likeness.
    alike = alike.withColumn("cosine", F.col("cosine") - 1e-9).unionByName(tagged)
    noticed = saved(best(alike, "id", "path").select(
        F.col("id").alias("own_id"), F.col("path").alias("own_path"), F.col("b.licence").alias("licence"),
        (-F.col("b.far")).alias("cosine")), "noticed")

    name = F.element_at(F.split("own_path", "/"), -1)
    folder = F.regexp_replace("own_path", "/?[^/]*$", "")
    licensed = saved(best(noticed.where(name.rlike(LICENCE_FILE)).withColumn("folder", folder), "folder").select(
        "folder", F.col("b.licence").alias("above_licence"), (-F.col("b.far")).alias("above_cosine")), "folders")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    near = (rows.select("path").where("path IS NOT NULL").distinct().select("path", F.explode(above).alias("folder"))
            .join(licensed, "folder").groupBy("path")
            .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "above_licence", "above_cosine")).alias("a")))
    near = near.select(F.col("path").alias("below"), "a.folder", "a.above_licence", "a.above_cosine")
    own_notice = F.col("licence").isNotNull()
    return (rows.select("id", "path")
            .join(noticed, F.col("id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(near, F.col("path") == F.col("below"), "left")
            .select(F.col("id").alias(id), F.col("path").alias(path),
                    F.coalesce("licence", "above_licence").alias("licence"),
                    F.when(own_notice, F.col("cosine")).otherwise(F.col("above_cosine")).alias("cosine"),
                    F.when(own_notice, F.col("path")).otherwise(F.col("folder")).alias("found_in")))
