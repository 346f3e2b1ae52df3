"""License texts among documents, found by digest.

A text is brought into a canonical form that ignores case, punctuation, copyright statements and the equivalent
spellings that license lists accept, and its digest is looked up among those of known licenses.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known notices of one line: (SPDX id, text).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "GNU General Public License, version 3"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Titles that may stand above a license text whose file has none, or before the title in the file.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        "The 3-Clause BSD License",
        'BSD 3-Clause "New" or "Revised" License',
        "New BSD License",
        "BSD License",
    ),
    "CC-BY-SA-4.0": ("Creative Commons",),
    "CC0-1.0": ("Creative Commons",),
}


def full_texts() -> list[tuple[str, str]]:
    """(SPDX id, text) of the license texts in ``license_texts``, in the forms in which they are passed on.

    A file is named by the id, with ``_`` and a number for a further edition. Texts also count without the advice
    that follows their terms, BSD texts with bullets for numbers, and texts of ``TITLES`` with each title.
    """
    found = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name):
        name = file.name.removesuffix(".txt").split("_")[0]
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = [text, terms, terms + end] if end else [text]
        if name.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\s*\d\. ", "* ", text))
        found += [(name, title + form) for form in forms for title in ("", *(f"{title}\n" for title in TITLES.get(name, ())))]
    return found


#: All that is looked up: (SPDX id, text).
KNOWN_LICENSES = NOTICES + full_texts()

#: Spellings that count as equal: (found, taken for). They apply in lower case, after punctuation is gone.
EQUIVALENTS = [
    ("licence", "license"),
    ("licencing", "licensing"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("copyright owner", "copyright holder"),
    ("copyright holders", "copyright holder"),
    ("the regents", "the copyright holder"),
    ("https ", "http "),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("fulfil ", "fulfill "),
    ("judgement", "judgment"),
    ("organisation", "organization"),
    ("version ", "v "),
    ("whilst", "while"),
]
#: Words after "copyright" in sentences of a license that a line break may put at the start of a line.
_SENTENCE = r"(?:and|or|in|on|if|is|are|to|law|laws|licen[sc]es?|holders?|owners?|ownership|notices?|statements?|interest|treaty|permission|disclaimer|doctrines|resulting|rights?)\b"
#: Where license text begins that follows a copyright statement on its line.
_TERMS = (
    r"permission (?:is hereby|to use)|redistribution and use|everyone is permitted|(?:is )?(?:licen[sc]ed|released|distributed) under"
    r"|this (?:work|software|program|file|source code form)\b|(?:the )?(?:mit|isc|bsd|apache|gnu|mozilla)\b[^\n]{0,30} licen[sc]e"
)
#: Statements of a copyright owner at the start of a line, not part of the license, and the address under them.
COPYRIGHT_STATEMENTS = (
    rf"(?im)^[ \t#*/;-]*+(?:copyright[ \t:]++(?!{_SENTENCE})|(?:\(c\)|©)(?=.*\b(?:19|20)\d\d\b)|all rights reserved"
    rf"|\d+ (?:franklin|temple) (?:street|place)).*?(?=$|\b(?:{_TERMS}))"
)
#: The holder whose name may not be used for endorsement, in canonical form.
ENDORSER = r"neither the names? of .{1,200}? nor the names of (?:its|their) contributors"
#: Every known license has one of these stems, so a text without them needs no digest.
STEMS = r"(?i)licen[sc]|permission|apache|gnu |redistribution"


def canonical(text: Column) -> Column:
    """The form in which equal licenses have equal text."""
    form = F.lower(F.regexp_replace(text, COPYRIGHT_STATEMENTS, " "))
    form = F.concat(F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for found, taken in EQUIVALENTS:
        form = F.replace(form, F.lit(found), F.lit(taken))
    return F.trim(F.regexp_replace(form, ENDORSER, "neither the holder nor contributors"))


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """(license, digest) of each known text."""
    texts = spark.createDataFrame(known, "license string, text string")
    return texts.select("license", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def scan_licenses(
    docs: DataFrame, known: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Licenses of every document: (id, license, notices).

    ``license`` is the known license that the entire text amounts to, or NULL; ``notices`` lists, sorted and
    without repeats, the licenses that single lines of the text name as entire notices. ``known`` replaces the built-in
    list of (id, text); its size bounds what is broadcast.

    NULL and empty texts have no license. Repeated rows and NULL ids give a row each, an empty table gives no rows,
    and all other columns are ignored.
    """
    digests = known_digests(docs.sparkSession, KNOWN_LICENSES if known is None else known)
    listed = digests.collect()  # as long as the known list
    names = F.create_map(*(F.lit(value) for row in listed for value in (row.digest, row.license)))
    stems = STEMS if known is None else "(?s)."
    lines = F.filter(F.split(F.col("text"), r"\r?\n"), lambda line: line.rlike(stems))
    named = F.transform(lines, lambda line: F.try_element_at(names, F.sha2(canonical(line), 256)))
    notices = F.array_sort(F.array_distinct(F.array_compact(named)))
    maybe = F.col("text").rlike(stems)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    scanned = texts.select(
        "id",
        F.when(maybe, F.sha2(canonical(F.col("text")), 256)).alias("digest"),
        F.when(maybe, notices).otherwise(F.array().cast("array<string>")).alias("notices"),
    )
    return scanned.join(F.broadcast(digests), "digest", "left").select("id", "license", "notices")
