"""Licence texts and notices found by digest, whatever their case, punctuation or copyright line.

Everything that may differ between two copies of one licence is normalised away,
and a whole text is then compared by its digest. A document is looked up as a
whole and line by line, so that a notice inside other text is found too.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual one-line notices, by SPDX identifier. Full licence texts lie in ``licence_texts``.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", "This project is licensed under the Apache License 2.0"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT", "This project is licensed under the MIT License"),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "Licensed under the GPL version 3", "SPDX-License-Identifier: GPL-3.0-only"),
    "GPL-2.0-only": ("This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0-only"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License", "Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("Released under CC0 1.0", "SPDX-License-Identifier: CC0-1.0"),
}

#: Spellings that mean the same in a licence.
EQUIVALENT = {"licence": "license", "organisation": "organization", "acknowledgement": "acknowledgment", "favour": "favor", "https": "http", "per cent": "percent"}


def canonical(text: Column) -> Column:
    """Lower case, copyright lines and punctuation dropped, equivalent spellings made one; lines stay apart.

    "(c) You must" and "(c) under" begin paragraphs of the Apache and Mozilla licences, not copyright lines.
    """
    out = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n(©]*(?:copyright\s*(?:\(c\)|©|\d{4}|\[yyyy\])|\(c\)(?!\s+(?:you|under)\b)|©)[^\n]*$", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in EQUIVALENT.items():
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def _whole(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: ``licence_id, text``.

    Of a text with an appendix on how to apply it, the part without that is a text too.
    """
    rows = [(name, text) for name, texts in NOTICES.items() for text in texts]
    for f in files("catalogscope.llm").joinpath("licence_texts").iterdir():
        if f.name.endswith(".txt"):
            text = f.read_text(encoding="utf-8")
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            rows += [(f.name.removesuffix(".txt"), part) for part in {text, terms, terms + end}]
    return spark.createDataFrame(sorted(rows), "licence_id string, text string")


def scan_licences(docs: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each licence found: ``key, line_no, licence_id``.

    ``line_no`` counts from 1 and is null where the document as a whole is the
    licence. ``known`` has ``licence_id, text``; digests shared by several
    licences give a row for each. Null, empty and unlicensed texts give no row, and
    repeated documents are each reported.
    """
    digests = known.select("licence_id", F.sha2(_whole(canonical(F.col("text"))), 256).alias("digest")).where(F.length(_whole(canonical(F.col("text")))) > 0).distinct()
    plain = docs.select(F.col(key).alias("doc"), canonical(F.col(text)).alias("plain")).withColumn("whole", _whole(F.col("plain")))
    lines = plain.select("doc", "whole", F.posexplode(F.concat(F.array("whole"), F.split("plain", "\n"))).alias("place", "part"))
    # blank lines would all have one digest, and a text's only line is the text
    parts = lines.withColumn("part", F.trim("part")).where("part <> '' and (place = 0 or part <> whole)")
    parts = parts.select("doc", F.when(F.col("place") > 0, F.col("place")).alias("line_no"), F.sha2("part", 256).alias("digest"))
    return parts.join(digests, "digest").select(F.col("doc").alias(key), "line_no", "licence_id")
