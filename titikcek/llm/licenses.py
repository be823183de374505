"""Licence scans: find the licence of every file by its notices, or by the nearest licence file above it.

Each line, paragraph and comment block of a text, and the text as a whole, is a sparse
TF-IDF vector that is compared with licence templates by cosine: usual notices, standard headers
and full texts. Word frequencies are counted over all files. SPDX tags are read as they
stand. A file without a notice of its own takes the licence
of the nearest directory above it that holds a licence file; that is a join on the directories of
its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from titikcek.llm.hashing import slices, word_hashes
from titikcek.llm.tables import written

_TEXTS = {name: (resources("titikcek.llm") / "licence_texts" / f"{name}.txt").read_text("utf-8") for name in (
    "MIT", "Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-3-Clause", "BSD-2-Clause", "ISC", "CC0-1.0")}
#: The header that the GNU licences ask for.
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
        "the Free Software Foundation, either version {1} of the License, or (at your option) any later version.")
_GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received a copy of "
             "the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_GNU_NAMES = (("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"), ("LGPL-3.0", "Lesser General Public License", "3"),
              ("LGPL-2.1", "Lesser General Public License", "2.1"), ("AGPL-3.0", "Affero General Public License", "3"))
_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
           "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
#: Notices, headers and texts by which licences are known: SPDX identifier, text.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
     '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language '
     "governing permissions and limitations under the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-1.0-or-later", "GNU General Public License"),  # the name alone allows any version
    *((name, f"GNU {title}, version {version}") for name, title, version in _GNU_NAMES),
    *((name, _GNU.format(title, version)) for name, title, version in _GNU_NAMES),
    *((name, (_GNU + _GNU_REST).format(title, version)) for name, title, version in _GNU_NAMES),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    *_TEXTS.items(),
    # The Affero licence is the GPL under its own name, but for one section.
    ("AGPL-3.0", _TEXTS["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")),
)
#: Cosine from which on a passage counts as a notice.
SIMILARITY = 0.7
#: Names of files that license their directory.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9.+-]+\)*)*)"
_COMMENT = r"^\s*([#*;%]|//|/\*|--|<!--)"


def _bare(texts: pa.Array) -> pa.Array:
    """Texts whose words have no punctuation around them; lines stay."""
    texts = pc.replace_substring_regex(texts.fill_null(""), r"[\pP\pS]+(\s|$)", r"\1")
    return pc.replace_substring_regex(texts, r"(^|\s)[\pP\pS]+", r"\1")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, starts = word_hashes(_bare(texts), fold_case=True)
    return words.view(np.int64), starts


def word_frequencies(files: DataFrame) -> DataFrame:
    """``word, n``: the number of files that have each word, by its hash."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], 8 << 20):
                words, starts = _words(batch["text"].slice(a, b - a))
                text = np.repeat(np.arange(b - a), np.diff(starts))
                order = np.lexsort((text, words))
                words, text = words[order], text[order]
                first = np.ones(len(words), bool)
                first[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
                found, n = np.unique(words[first], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["word", "n"])

    return files.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of some texts, and for each passage its text, first word and end: lines, paragraphs, comment blocks, whole texts."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    text = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy(zero_copy_only=False))
    words, at = _words(lines.flatten())
    comment = pc.match_substring_regex(lines.flatten(), _COMMENT).to_numpy(zero_copy_only=False)
    filled = np.diff(at) > 0
    found = [np.stack([text, at[:-1], at[1:]])]
    for kind in (comment * 2 + filled, comment, np.zeros(len(text))):
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (kind[1:] != kind[:-1])))
        found.append(np.stack([text[first], at[first], at[np.append(first[1:], len(text))]]))
    owner, first, last = np.unique(np.concatenate(found, axis=1), axis=1)
    some = last > first
    return words, owner[some], first[some], last[some]


def notices(files: DataFrame, templates=TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``path, licence, similarity`` of the notice of each file that has one.

    A tag holds before all else, then the notice with the most words. Ties go to the more similar template, then to
    the one that stands first. Null and blank texts have no notice.
    """
    frequencies = written(word_frequencies(files), "word-frequencies")
    total = files.count()
    words, starts = _words(pa.array([text for _, text in templates], pa.string()))
    vocabulary, place = np.unique(words, return_inverse=True)
    known = F.broadcast(files.sparkSession.createDataFrame([(w,) for w in vocabulary.tolist()], "word long"))
    counts = dict(frequencies.join(known, "word").collect())
    idf = np.log((1 + total) / (1 + np.array([counts.get(w, 0) for w in vocabulary.tolist()]))) + 1
    vectors = np.zeros((len(templates), len(vocabulary) + 1))  # the last column is for all other words
    np.add.at(vectors, (np.repeat(np.arange(len(templates)), np.diff(starts)), place), idf[place])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[:, :-1] *= idf
    names = [name for name, _ in templates]

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Passages that reach the similarity if their other words are in all files, with those words."""
        for batch in batches:
            for a, b in slices(batch["text"]):
                words, owner, first, last = _passages(batch["text"].slice(a, b - a))
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                at[vocabulary[at] != words] = len(vocabulary)
                sums = lambda values: (s := np.concatenate([[0.0], np.cumsum(values[at])]))[last] - s[first]
                least = np.sqrt(sums(np.append(idf ** 2, 1.0)))
                best, name = np.zeros(len(owner)), np.zeros(len(owner), np.int64)
                for k, vector in enumerate(vectors):
                    product = sums(vector)
                    name[product > best + 1e-9] = k
                    best = np.where(product > best + 1e-9, product, best)
                rows = []
                for i in np.flatnonzero(best >= (similarity - 1e-6) * least).tolist():
                    own, n = np.unique(at[first[i]:last[i]], return_counts=True)
                    inside = own < len(vocabulary)
                    others, m = np.unique(words[first[i]:last[i]][at[first[i]:last[i]] == len(vocabulary)], return_counts=True)
                    rows.append({"path": batch["path"][a + int(owner[i])].as_py(), "passage": int(first[i]), "n_words": int(last[i] - first[i]),
                                 "licence": names[name[i]], "product": float(best[i]), "square": float(((n[inside] * idf[own[inside]]) ** 2).sum()),
                                 "others": [{"word": w, "times": t} for w, t in zip(others.tolist(), m.tolist(), strict=True)]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("path", pa.string()), ("passage", pa.int64()), ("n_words", pa.int64()), ("licence", pa.string()), ("product", pa.float64()),
                        ("square", pa.float64()), ("others", pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int64())])))])
    passages = written(files.select("path", "text").mapInArrow(
        likely, "path string, passage long, n_words long, licence string, product double, square double, others array<struct<word:long,times:long>>"), "passages")
    plain = ["path", "passage", "n_words", "licence", "product", "square"]
    weight = F.col("times") * (F.log((1 + F.lit(total)) / (1 + F.col("n"))) + 1)
    others = passages.where(F.size("others") > 0).select(*plain, F.inline("others")).join(frequencies, "word")
    others = others.groupBy(*plain).agg(F.sum(weight * weight).alias("rest"))
    compared = passages.where(F.size("others") == 0).select(*plain, F.lit(0.0).alias("rest")).unionByName(others)
    cosine = F.least(F.lit(1.0), F.col("product") / F.sqrt(F.col("square") + F.col("rest")))
    found = compared.select("path", "licence", cosine.alias("similarity"), "n_words", "passage").where(F.col("similarity") >= similarity)
    tags = files.select("path", F.regexp_extract("text", _TAG, 1).alias("licence")).where("licence <> ''")
    found = found.unionByName(tags.select("path", "licence", F.lit(1.0).alias("similarity"), F.lit((1 << 62)).alias("n_words"), F.lit(0).cast("long").alias("passage")))
    best = found.groupBy("path").agg(F.max_by(F.struct("licence", "similarity"), F.struct("n_words", "similarity", -F.col("passage"))).alias("best"))
    return best.select("path", "best.licence", "best.similarity")


def scan(files: DataFrame, templates=TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """Every file with ``licence``, ``similarity`` and ``licensed_by``: the path of the file whose notice holds.

    ``files`` has ``path`` (unique, parts separated by slashes) and ``text``. A file with a notice
    licenses itself. Of several licence files in a directory, the best match holds, then the
    first by name. All three columns are null where no licence is found. Rows without a path are left out.
    """
    files = files.where("path IS NOT NULL").drop("licence", "similarity", "licensed_by")
    found = written(notices(files, templates, similarity), "notices")
    parts = F.split("path", "/")
    inherited = found.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).select(
        F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/").alias("directory"), F.struct(-F.col("similarity"), "path", "licence").alias("by"))
    inherited = inherited.groupBy("directory").agg(F.min("by").alias("by"))
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = files.select("path", F.posexplode(F.array_distinct(above)).alias("depth", "directory")).join(inherited, "directory")
    nearest = nearest.groupBy("path").agg(F.max_by("by", "depth").alias("_above")).withColumnRenamed("path", "_inheriting")
    own = found.select(F.col("path").alias("_own"), F.col("licence").alias("_licence"), F.col("similarity").alias("_similarity"))
    joined = files.join(own, F.col("path") == F.col("_own"), "left").join(nearest, F.col("path") == F.col("_inheriting"), "left")
    return joined.select(
        *files.columns, F.coalesce("_licence", "_above.licence").alias("licence"),
        F.coalesce("_similarity", -F.col("_above")["col1"]).alias("similarity"), F.coalesce("_own", "_above.path").alias("licensed_by"))
