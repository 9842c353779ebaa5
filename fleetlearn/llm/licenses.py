"""Recognition of licence texts and notices by their sentences. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlearn.llm.common import row_keys

#: Known licence sentences: identifier, wording in lower case with single spaces between words.
SENTENCES = (
    ("apache-notice", "licensed under the apache license version 2 0"),
    ("apache-notice", "licensed under the apache license version 2 0 the license"),
    ("apache-notice", "released under the apache license version 2 0"),
    ("apache-notice", "this work is licensed under the apache license version 2 0"),
    ("apache-terms", "terms and conditions for use reproduction and distribution"),
    ("apache-comply", "you may not use this file except in compliance with the license"),
    ("mit-notice", "released under the mit license"),
    ("mit-notice", "licensed under the mit license"),
    ("mit-notice", "this work is licensed under the mit license"),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"),
    ("mit-keep-notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc-grant", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-grant", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    ("bsd-binary", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-endorse", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-as-is", "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    ("gpl-3-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3-notice", "licensed under the gnu general public license version 3"),
    ("gpl-3-notice", "released under the gnu general public license version 3"),
    ("gpl-free", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2-free", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("gpl-terms", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("gpl-3-terms", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"),
    ("gpl-2-terms", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"),
    ("version-3-or-later", "either version 3 of the license or at your option any later version"),
    ("version-2-or-later", "either version 2 of the license or at your option any later version"),
    *(
        (f"{name}-{part}", f"{start}{end}")
        for name, words in (("lgpl", "lesser"), ("agpl", "affero"))
        for start in [f"you can redistribute it and or modify it under the terms of the gnu {words} general public license as published by the free software foundation"]
        for part, end in (("terms", ""), *((f"{v.replace(' ', '.')}-terms", f" either version {v} of the license or at your option any later version") for v in ("2 1", "3")))
    ),
    ("version-2.1-or-later", "either version 2 1 of the license or at your option any later version"),
    ("mpl-2-notice", "this source code form is subject to the terms of the mozilla public license v"),
    ("mpl-2-notice", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0-waiver", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("cc-by-nc-4-notice", "licensed under cc by nc 4 0"),
    ("cc-by-nc-4-notice", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-4-notice", "licensed under cc by 4 0"),
    ("cc-by-4-notice", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa-4-notice", "licensed under cc by sa 4 0"),
    ("cc-by-sa-4-notice", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("reserved", "all rights reserved"),
)

#: Sentences that hold a name or vary before their known end, as LIKE patterns, and the identifier whose wording stands for them.
VARIANTS = (
    ("neither the name of %", "bsd-endorse"),
    ("%be used to endorse or promote products derived from this software without specific prior written permission", "bsd-endorse"),
    ("this software is provided by % as is and any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed", "bsd-as-is"),
    ("to the extent possible under law % waived all copyright and related or neighboring rights to %", "cc0-waiver"),
)

#: What only says that rights are kept; it counts where no licence grants any.
RESERVED = "Proprietary"

#: Licence rules: SPDX-style name, then the sentences that must follow one another.
#: Unknown sentences may stand between them, known ones may not.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-comply",)),
    ("Apache-2.0", ("apache-terms",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    ("ISC", ("isc-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("GPL-3.0", ("gpl-3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl-2-free",)),
    ("GPL-3.0-or-later", ("gpl-3-terms",)),
    ("GPL-2.0-or-later", ("gpl-2-terms",)),
    ("GPL-3.0-or-later", ("gpl-terms", "version-3-or-later")),
    ("GPL-2.0-or-later", ("gpl-terms", "version-2-or-later")),
    ("LGPL-2.1-or-later", ("lgpl-2.1-terms",)),
    ("LGPL-2.1-or-later", ("lgpl-terms", "version-2.1-or-later")),
    ("LGPL-3.0-or-later", ("lgpl-3-terms",)),
    ("LGPL-3.0-or-later", ("lgpl-terms", "version-3-or-later")),
    ("AGPL-3.0-or-later", ("agpl-3-terms",)),
    ("AGPL-3.0-or-later", ("agpl-terms", "version-3-or-later")),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-notice",)),
    ("CC-BY-4.0", ("cc-by-4-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-notice",)),
    (RESERVED, ("reserved",)),
)

# A sentence ends at a mark followed by white space or at a blank line, as after
# titles and copyright lines; in the second reading every line break ends one.
_END = r"(?<=[.!?:;])[ \t-\r]+|\n[ \t\r]*\n[ \t-\r]*"
_END_OR_LINE = r"(?<=[.!?:;])[ \t-\r]+|\n"

# A licence tag and its expression; exceptions after WITH are no licences.
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, key1, key2, licenses, sentences)`` for every document in which a licence rule matches.

    A document's sentences are compared with ``SENTENCES`` without case and
    punctuation, once with line breaks as white space, as licence texts wrap,
    and once with line breaks as ends, as notices stand on lines of their own.
    ``licenses`` lists the matched names of ``RULES`` and those in SPDX tags, in
    order of name; ``sentences`` the identifiers found, in order of appearance,
    or ``spdx-tag`` if only tags tell the licence. "All rights reserved" counts
    only in documents without a licence. Rows that
    repeat a document give one row. Null and empty texts match nothing.
    """
    spark = docs.sparkSession
    known = F.broadcast(spark.createDataFrame([(text, name) for name, text in SENTENCES], "sentence string, name string"))
    rules = F.broadcast(spark.createDataFrame([(name, "," + ",".join(parts) + ",") for name, parts in RULES], "license string, parts string"))

    readings = F.array(F.split("text", _END), F.split("text", _END_OR_LINE))
    rows = docs.select("doc_id", *row_keys(), F.posexplode(readings).alias("reading", "parts"))
    rows = rows.select("doc_id", "key1", "key2", "reading", F.posexplode("parts").alias("at", "sentence"))
    rows = rows.withColumn("sentence", F.trim(F.regexp_replace(F.lower("sentence"), "[^a-z0-9]+", " ")))
    wording = dict(SENTENCES)
    for pattern, name in VARIANTS:
        rows = rows.withColumn("sentence", F.when(F.col("sentence").like(pattern), F.lit(wording[name])).otherwise(F.col("sentence")))
    found = rows.join(known, "sentence")
    order = F.array_sort(F.collect_set(F.struct("at", "name")))
    found = found.groupBy("doc_id", "key1", "key2", "reading").agg(F.transform(order, lambda x: x["name"]).alias("names"))
    matched = found.join(rules, F.expr("contains(concat(',', array_join(names, ','), ','), parts)"))
    matched = matched.select("doc_id", "key1", "key2", "reading", "names", F.array("license").alias("licenses"))
    tags = F.regexp_replace(F.array_join(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1)), " "), r"[ \t]WITH[ \t]+[^ \t]+|[()]", "")
    tags = F.filter(F.split(tags, "[ \t]+"), lambda x: ~x.isin("", "AND", "OR"))
    tagged = docs.where(F.contains("text", F.lit("SPDX-License-Identifier:"))).select("doc_id", *row_keys(), F.lit(2).alias("reading"), F.array(F.lit("spdx-tag")).alias("names"), tags.alias("licenses"))
    matched = matched.unionByName(tagged.where(F.size("licenses") > 0))
    names = F.max_by("names", F.struct(F.size("names"), -F.col("reading")))
    found = matched.groupBy("doc_id", "key1", "key2").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("licenses")))).alias("licenses"), names.alias("sentences"))
    granted = F.array_remove("licenses", RESERVED)
    return found.withColumn("licenses", F.when(F.size(granted) > 0, granted).otherwise(F.col("licenses")))
