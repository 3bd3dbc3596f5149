"""Licence scan by canonical digest lookup.

A text is brought to one canonical form (lower case, no punctuation, no
copyright lines, one spelling per word), hashed, and joined with the digests
of known licence texts and notices.  Whole documents and each of their lines
are looked up, so both a licence file and a one-line notice are found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.common import text_of

#: One-line notices and the licence each declares (SPDX identifiers).
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "SPDX-License-Identifier: MIT": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "SPDX-License-Identifier: GPL-3.0-only": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}

#: Spellings that mean the same, after punctuation has gone.
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "per cent": "percent",
    "https www": "http www",
    "https fsf": "http fsf",
}


def canonical(text: Column) -> Column:
    """The canonical form, line by line: words separated by one blank, lines without words empty."""
    out = F.lower(text_of(text))
    out = F.regexp_replace(out, r"(?m)^[ \t]*(?:copyright\b|\(c\)|©|all rights reserved\.?[ \t]*$)[^\n]*$", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(out, r" ?\n ?", "\n")


#: Where the terms of a licence end; advice on how to apply it follows, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"


def known_texts(spark: SparkSession) -> DataFrame:
    """The licence texts and notices that ship with the library: (license, text).

    Texts count with and without their title, and with and without what follows
    their terms.  A file is named after its licence, and after a blank its variant.
    """
    folder = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts")
    rows = [(license_id, notice) for notice, license_id in NOTICES.items()]
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            text = f.read().strip()
        license_id = name.removesuffix(".txt").split(" ")[0]
        rows.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        for whole in {text, text.partition(END)[0] + END} if END in text else {text}:
            rows += [(license_id, whole), (license_id, whole.partition("\n\n")[2])]
    return spark.createDataFrame(rows, "license string, text string")


#: Digests that are sent to every task; more are joined by a shuffle.
SENT_DIGESTS = 100_000


def _whole(lines: Column) -> Column:
    return F.trim(F.regexp_replace(lines, r"\n+", " "))


def scan(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every known licence text found in ``docs``.

    Returns one row per find: ``id_col``, ``license``, ``line`` (number of the
    matching line from 1, or 0 when the whole document is the licence) and
    ``digest`` (hex SHA-256 of the canonical text).  A document of one line
    that matches is reported as a whole.  Documents without a find, among them
    empty and null texts, give no row; repeated rows are each reported.
    ``known`` holds (license, text) and defaults to the texts shipped here.
    """
    known = known if known is not None else known_texts(docs.sparkSession)
    digests = (known.select("license", F.sha2(_whole(canonical(F.col("text"))), 256).alias("digest"))
               .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())
    if digests.limit(SENT_DIGESTS + 1).count() <= SENT_DIGESTS:
        digests = F.broadcast(digests)
    lines = docs.select(F.col(id_col).alias("_id"), canonical(F.col(text_col)).alias("_canonical"))
    parts = F.split(F.col("_canonical"), "\n")
    texts = F.when(F.instr(F.col("_canonical"), "\n") > 0, F.concat(F.array(_whole(F.col("_canonical"))), parts)) \
        .otherwise(F.array(F.col("_canonical")))
    found = lines.select("_id", F.posexplode(texts).alias("line", "part")).where("part != ''") \
        .select("_id", "line", F.sha2(F.trim("part"), 256).alias("digest"))
    return found.join(digests, "digest").select(F.col("_id").alias(id_col), "license", "line", "digest")
