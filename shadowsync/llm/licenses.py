"""Licence scans of source trees.

The parts of a file that can state its licence are compared with full licence texts, standard
headers and short notices, by the cosine of their TF-IDF vectors. A file without a licence of
its own takes that of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices and titles by SPDX identifier. One without a version stands for any.
NOTICES = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-Clause license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
]

GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation; either version {version} of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the GNU {name} for more details. You should have received a copy of the GNU {name} along
with this program. If not, see <https://www.gnu.org/licenses/>."""

#: What the licences ask to put at the top of each file.
HEADERS = [
    ("AGPL-3.0", GNU_HEADER.format(name="Affero General Public License", version="3")),
    ("GPL-2.0", GNU_HEADER.format(name="General Public License", version="2")),
    ("GPL-3.0", GNU_HEADER.format(name="General Public License", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(name="Lesser General Public License", version="3")),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
]

#: Names of files that license their directory, without an extension.
LICENSE_FILES = ("LICENSE", "LICENCE", "COPYING")

#: A comment at one stretch: marked lines, or all between an opening and a closing mark.
COMMENT = r'(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?"""|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+(?:\n|$))++)'

#: The licence that a line names by its identifier, or several joined by AND, OR and WITH.
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]*[\w+]\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]*[\w+]\)*)*)"


def license_texts() -> list[tuple[str, str]]:
    """The full texts that come with this package, by SPDX identifier."""
    found = (f for f in resources("shadowsync.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return sorted((f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in found)


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def weigh(texts: DataFrame, rarity: DataFrame, unseen: float) -> DataFrame:
    """key, term and weight, scaled such that each key's weights have length 1."""
    counts = texts.select("key", F.explode(terms(F.col("text"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("n"))
    weights = counts.join(F.broadcast(rarity), "term", "left").select("key", "term", ((1 + F.log("n")) * F.coalesce("rarity", F.lit(unseen))).alias("weight"))
    norms = weights.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return weights.filter("weight > 0").join(norms, "key").select("key", "term", (F.col("weight") / F.col("norm")).alias("weight"))


def match_licenses(texts: DataFrame, known: list[tuple[str, str]]) -> DataFrame:
    """For each text (key and text) the license of the most similar known one: key, license and similarity."""
    patterns = texts.sparkSession.createDataFrame([(i, *k) for i, k in enumerate(known)], "key int, license string, text string")
    rarity = patterns.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).groupBy("term").agg(F.log((1 + F.lit(len(known))) / (1 + F.count(F.lit(1)))).alias("rarity"))
    unseen = 1.0
    weighed = weigh(patterns, rarity, unseen).join(F.broadcast(patterns.select("key", "license")), "key").select(F.col("key").alias("pattern"), "license", "term", F.col("weight").alias("known_weight"))
    products = weigh(texts, rarity, unseen).join(F.broadcast(weighed), "term").groupBy("key", "pattern", "license").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("similarity"))
    return products.groupBy("key").agg(F.max(F.struct("similarity", "license")).alias("best")).select("key", "best.license", "best.similarity")


def statements(text: Column, is_license_file: Column) -> Column:
    """What can state a file's licence, as (whole, text): comments at its top, paragraphs and lines that speak of a licence, and all of a licence file."""
    speaks = lambda x: x.rlike("(?i)licen[sc]e")
    top = F.regexp_extract(text, rf"^(?:\s*+{COMMENT})++", 0)
    whole = F.concat(F.regexp_extract_all(top, F.lit(f"({COMMENT})")), F.filter(F.split(text, r"\n[ \t\r]*\n"), speaks), F.when(is_license_file, F.array(text)).otherwise(F.array()))
    mark = lambda texts, whole: F.transform(texts, lambda x: F.struct(F.lit(whole).alias("whole"), x.alias("text")))
    return F.array_distinct(F.concat(mark(whole, True), mark(F.filter(F.split(text, "\n"), speaks), False)))


def scan_licenses(files: DataFrame, at_least: float = 0.6, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of every file.

    files: path and text; other columns are ignored. Compared are the comments at the top of a
    file, all its paragraphs and lines that speak of a licence, and licence files as a whole. The
    known text with the highest similarity counts if it has `at_least` that; of equal ones, the
    last name. A single line counts only where nothing longer is similar enough. A line with an
    SPDX identifier is taken at its word, before all else.
    A file without a licence of its own inherits from the nearest directory on its path, its own included,
    with a licence file that has one. A null path has no directory; rows that share a path are scanned apart.

    Returns path, license, similarity and licensed_by: the file's own path, the directory that
    it inherits from, or null for a file without licence.
    """
    name = F.upper(F.regexp_replace(F.regexp_extract("path", "[^/]*$", 0), r"\..*$", ""))
    is_license_file = F.coalesce(name.isin(*LICENSE_FILES), F.lit(False))
    file = F.xxhash64("path", "text").alias("file")
    stated = files.select(file, F.explode(statements(F.col("text"), is_license_file)).alias("part")).select("file", "part.whole", "part.text", F.md5("part.text").alias("key"))
    matched = match_licenses(stated.select("key", "text").dropDuplicates(["key"]), known or [*NOTICES, *HEADERS, *license_texts()]).filter(F.col("similarity") >= at_least)
    similar = stated.drop("text").join(matched, "key").select("file", F.col("whole").cast("int").alias("rank"), "similarity", "license")
    named = files.select(file, F.explode(F.regexp_extract_all("text", F.lit(IDENTIFIER))).alias("license")).select("file", F.lit(2).alias("rank"), F.lit(1.0).alias("similarity"), "license")
    own = similar.unionAll(named).groupBy("file").agg(F.max(F.struct("rank", "similarity", "license")).alias("own"))
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    scanned = files.select("path", file, is_license_file.alias("grants"), directory.alias("directory")).join(own, "file", "left")

    granted = scanned.filter(F.col("grants") & F.col("own").isNotNull()).groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("granted"))
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    chain = scanned.select("directory").distinct().select("directory", F.explode(F.array_distinct(F.concat(above, F.array(F.lit(""))))).alias("above"))
    nearest = chain.join(granted, "above").groupBy("directory").agg(F.max_by(F.struct("above", "granted"), F.length("above")).alias("inherited"))
    return scanned.join(nearest, "directory", "left").select(
        "path",
        F.coalesce("own.license", "inherited.granted.license").alias("license"),
        F.coalesce("own.similarity", "inherited.granted.similarity").alias("similarity"),
        F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("inherited.above")).alias("licensed_by"),
    )
