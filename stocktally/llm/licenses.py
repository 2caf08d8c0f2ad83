"""Licences of files: notices matched to templates by TF-IDF cosine, then inherited down the folders.

Whatever speaks of licences in a file is compared with short notices and with the full texts of headers and
licence files: each sentence, each paragraph, and all such paragraphs together.  A file that is named like
a licence file, or that consists of its notice, also gives its licence to the folder it lies in; files
without a notice take the licence of their nearest folder that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktally.llm.common import stored
from stocktally.operators.joins import checked_broadcast
from stocktally.sources.tables import read_table

# Texts that licence files and source headers quote.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published
by the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of
the GNU {0} along with this program. If not, see https://www.gnu.org/licenses/"""

# Notices with their SPDX identifiers where there are any.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", _MIT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", _APACHE),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", _GNU.format("General Public License", 3)),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("General Public License", 2)),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", 3)),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GNU.format("Affero General Public License", 3)),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("proprietary", "All rights reserved"),
)
# A licence that files also state beside others; it counts where no other is found.
BESIDE_OTHERS = "proprietary"
LEAST_SIMILARITY = 0.5
# Every template has one of these, and so has each of its paragraphs.
_SPEAKS = r"(?i)licen[cs]e|copyright|rights reserved|public domain|spdx|hereby granted|redistribut|warrant"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
_LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
_SENTENCE_END = r"\n|(?<=[.!?]) +"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.\-]+|[.\-]+(?=[^\p{L}\p{N}]|$)"), lambda w: w != "")


def match_notices(notices: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = LEAST_SIMILARITY) -> DataFrame:
    """(id, license, similarity) of the best template for each of (id, notice) that reaches ``least``.

    Terms weigh more the fewer templates have them; a term that no template has weighs most.  Of equally similar
    licences the last by name wins, and 'proprietary' only wins alone."""
    known = notices.sparkSession.createDataFrame(
        [(n, *template) for n, template in enumerate(templates)], "template int, license string, text string")

    def counted(df: DataFrame, name: str, text: str) -> DataFrame:
        return (df.select(name, F.explode(_terms(F.col(text))).alias("term"))
                .groupBy(name, "term").agg(F.count("*").alias("n")))

    terms = counted(known, "template", "text")
    rarity = terms.groupBy("term").agg((1 + F.log(F.lit(len(templates) + 1.0) / (1 + F.count("*")))).alias("rarity"))
    highest = 1 + F.log(F.lit(len(templates) + 1.0))
    terms = terms.join(rarity, "term").withColumn("weight", F.col("n") * F.col("rarity"))
    lengths = terms.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_length"))
    terms = terms.select("term", "template", "weight").join(lengths, "template")
    heard = (counted(notices, "id", "notice").join(F.broadcast(rarity), "term", "left")
             .withColumn("own", F.col("n") * F.coalesce("rarity", highest)))
    own_length = heard.groupBy("id").agg(F.sqrt(F.sum(F.col("own") ** 2)).alias("own_length"))
    products = (heard.join(F.broadcast(terms), "term").groupBy("id", "template")
                .agg((F.sum(F.col("own") * F.col("weight")) / F.first("template_length")).alias("product")))
    names = F.broadcast(known.select("template", "license"))
    return (products.join(own_length, "id").join(names, "template").withColumn("similarity", F.col("product") / F.col("own_length"))
            .where(F.col("similarity") >= least)
            .groupBy("id").agg(F.max(_better()).alias("best")).select("id", "best.license", "best.similarity"))


def _better() -> Column:
    return F.struct((F.col("license") != BESIDE_OTHERS).alias("telling"), "similarity", "license")


def scan_licenses(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text") -> DataFrame:
    """(key, license, similarity, inherited_from) for every file, by path and text.

    A file's own best notice wins; else ``inherited_from`` names the nearest folder above it whose
    licence file decided, and without one both are null.  If a folder has several licence files, the
    best match counts.  Null texts have no notice, files with a null path inherit nothing, and
    repeated keys count as one file: the one with the smallest path.  Other columns are left out."""
    rows = files.select(F.col(key).alias("_key"), F.col(path).alias("_path"), F.col(text).alias("_text"))
    speaking = rows.where(F.col("_text").rlike(_SPEAKS))

    def telling(parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda part: part.rlike(_SPEAKS)), F.trim)

    paragraphs = telling(F.split("_text", _PARAGRAPH_END))
    notices = F.array_distinct(F.concat(telling(F.split("_text", _SENTENCE_END)), paragraphs,
                                        F.array(F.array_join(paragraphs, "\n\n"))))
    heard = stored(speaking.select("_key", "_path", F.length(F.trim("_text")).alias("_size"), F.explode(notices).alias("notice"))
                   .withColumn("id", F.md5("notice")), "notices")
    whole = F.col("_path").rlike(_LICENSE_FILE) | (F.length("notice") == F.col("_size"))
    best = _better()
    matched = heard.withColumn("_whole", whole).drop("notice").join(
        match_notices(heard.select("id", "notice").dropDuplicates(["id"])), "id")
    own = stored(matched.groupBy("_key").agg(F.max(best).alias("own"), F.max(F.when(F.col("_whole"), best)).alias("for_folder"),
                                             F.min("_path").alias("_path")), "file-licenses")

    folder = F.regexp_replace("_path", r"/?[^/]*$", "")
    decided = (own.where("for_folder is not null and _path is not null")
               .groupBy(folder.alias("above")).agg(F.max("for_folder").alias("given")))
    places = rows.groupBy("_key").agg(F.min("_path").alias("_path")).withColumn("folder", folder)
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    nearest = (places.select("folder").where("folder is not null").distinct()
               .select("folder", F.explode(above).alias("up")).select("folder", "up.depth", "up.above")
               .join(decided, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "given")).alias("near")))
    # Stored and only sent along if short, so that a folder with very many files can be split.
    nearest = checked_broadcast(stored(nearest, "folder-licenses"))
    found = places.join(own.select("_key", "own"), "_key", "left").join(nearest, "folder", "left")
    license_ = F.coalesce("own", "near.given")
    return found.select(F.col("_key").alias(key), license_["license"].alias("license"),
                        license_["similarity"].alias("similarity"),
                        F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from"))


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence; documents lie in a folder per source and language."""
    docs = read_table(spark, folder, "documents")
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    return scan_licenses(docs.select("doc_id", path.alias("path"), "text"))
