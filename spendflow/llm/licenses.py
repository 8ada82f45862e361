"""License recognition by sentence rules.

Texts are lower-cased and reduced to words, with marks where a sentence can begin
or end. Comment signs and the line breaks of wrapped text fall away, so a header
in a source file reads like the same text on one line. Known sentences have
identifiers, and an ordered rule names a license by a run of identifiers. Rules
are tried longest first on a document's sequence of identified sentences, so a
full header wins over its last sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.llm.common import read

_GPL = "it under the terms of the gnu general public license as published by the free software foundation"
_CC = "licensed under a creative commons attribution"
# Known license sentences in normalised form, by identifier: as the license texts and headers have them, then in short.
SENTENCES = {
    "apache-licensed-under": ["licensed under the apache license version 2 0 the license", "licensed under the apache license version 2 0"],
    "apache-contributed": [
        "the asf licenses this file to you under the apache license version 2 0 the license",
        "the asf licenses this file to you under the apache license version 2 0",
    ],
    "apache-may-not-use": ["you may not use this file except in compliance with the license"],
    "apache-obtain": [f"you may obtain a copy of the license at {h} www apache org licenses license 2 0" for h in ("http", "https")],
    "apache-title": ["apache license version 2 0 january 2004"],
    "bsd-redistribution": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "cc-by": ["licensed under cc by 4 0", *[f"{x}{_CC} 4 0 international license" for x in ("", "this work is ")]],
    "cc-by-nc": ["licensed under cc by nc 4 0", *[f"{x}{_CC} noncommercial 4 0 international license" for x in ("", "this work is ")]],
    "cc-by-sa": ["licensed under cc by sa 4 0", *[f"{x}{_CC} sharealike 4 0 international license" for x in ("", "this work is ")]],
    "gpl3-work": [
        "this work is licensed under the gnu general public license version 3",
        f"you can redistribute it and or modify {_GPL} version 3",
        f"you can redistribute it and or modify {_GPL} version 3 of the license",
    ],
    "gpl3-title": ["gnu general public license version 3 29 june 2007"],
    "gpl-redistribute": [f"you can redistribute it and or modify {_GPL}"],
    "gpl-or-later": ["either version 3 of the license or at your option any later version"],
    "gpl3-notice": [f"you can redistribute it and or modify {_GPL} either version 3 of the license or at your option any later version"],
    "mit-granted": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
        " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "mit-released": ["released under the mit license"],
    "mpl-subject": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}
# License names by the run of sentences that states them, in order of precedence.
RULES = [
    (("apache-licensed-under", "apache-may-not-use", "apache-obtain"), "Apache-2.0"),
    (("apache-contributed", "apache-may-not-use", "apache-obtain"), "Apache-2.0"),
    (("gpl3-title", "gpl3-notice"), "GPL-3.0-only"),
    (("gpl-redistribute", "gpl-or-later"), "GPL-3.0-or-later"),
    (("mit-granted", "mit-notice"), "MIT"),
    (("apache-licensed-under",), "Apache-2.0"),
    (("apache-contributed",), "Apache-2.0"),
    (("apache-title",), "Apache-2.0"),
    (("gpl3-notice",), "GPL-3.0-or-later"),
    (("gpl3-title",), "GPL-3.0-only"),
    (("gpl3-work",), "GPL-3.0-only"),
    (("mit-released",), "MIT"),
    (("mit-granted",), "MIT"),
    (("bsd-redistribution",), "BSD"),
    (("mpl-subject",), "MPL-2.0"),
    (("cc-by-nc",), "CC-BY-NC-4.0"),
    (("cc-by-sa",), "CC-BY-SA-4.0"),
    (("cc-by",), "CC-BY-4.0"),
]
# Texts that hold none of these words are not searched.
HINT = "(?i)licen[cs]e|permission|permitted|copy|redistribut|version"
# A sentence can end after one of .!?;: and at a line feed; inside a known sentence both are passed over.
SENTENCE_END = "[.!?;:](?=[\\s\"')\\]]|$)"


def normalised(text: Column) -> Column:
    """Words in lower case with a space between them, or a line feed where a sentence can begin or end."""
    marked = F.regexp_replace(F.lower(text), SENTENCE_END, "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(marked, "[^\\p{L}\\p{Nd}\n]+", " "), " ?\n[ \n]*", "\n"), F.lit(" \n"))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in their order."""
    forms = {form: name for name, each in SENTENCES.items() for form in each}
    known = F.create_map(*[F.lit(x) for pair in forms.items() for x in pair])
    any_form = "|".join(form.replace(" ", "[ \n]") for form in sorted(forms, key=len, reverse=True))
    found = F.regexp_extract_all(normalised(text), F.lit(f"(?<![^\n])(?:{any_form})(?![^\n])"), F.lit(0))
    return F.transform(found, lambda s: F.try_element_at(known, F.translate(s, "\n", " ")))


def recognise(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, sentences, licenses``, both arrays, empty when none is found.

    A rule fits when its identifiers follow each other in the document's
    sequence. Sentences used by an earlier rule are taken out before the next is
    tried. Null and empty texts hold no license.
    """
    found = docs.select("doc_id", F.when(F.col("text").rlike(HINT), sentence_ids(F.col("text"))).otherwise(F.array().cast("array<string>")).alias("sentences"))
    found = found.withColumn("sentences", F.coalesce("sentences", F.array().cast("array<string>")))
    rest, names = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")), []
    df = found.withColumn("_rest", rest)
    for i, (run, name) in enumerate(RULES):
        key = "".join(f"|{s}|" for s in run)
        df = df.withColumn(f"_hit{i}", F.when(F.contains("_rest", F.lit(key)), F.lit(name)))
        df = df.withColumn("_rest", F.replace("_rest", F.lit(key), F.lit("/")))
        names.append(f"_hit{i}")
    licenses = F.array_distinct(F.array_compact(F.array(*names)))
    return df.select("doc_id", "sentences", licenses.alias("licenses"))


def document_licenses(spark: SparkSession, data_root: str) -> DataFrame:
    """Licenses stated in every document of the corpus."""
    return recognise(read(spark, data_root, "documents"))
