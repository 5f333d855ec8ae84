"""Licences that texts declare or quote, recognised sentence by sentence.

Each sentence of a text is normalised and looked up among the known sentences of
licences.  What remains is a short sequence of sentence names, and a licence is
found where its rule, an ordered list of such names, occurs in it.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import ascii_lower, read_table

_GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software"
              " Foundation, {}.")
_LATER = "either version {} of the License, or (at your option) any later version"

# Sentences of well-known licences and notices, as they are published.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"
                 " files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy,"
                 " modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software"
                 " is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the"
                     " Software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the"
                    " License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-grant": _GNU_GRANT.format("General Public License", _LATER.format(3)),
    "gpl2-grant": _GNU_GRANT.format("General Public License", _LATER.format(2)),
    "gpl2-only-grant": _GNU_GRANT.format("General Public License", "version 2"),
    "gpl3-only-grant": _GNU_GRANT.format("General Public License", "version 3"),
    "lgpl2-grant": _GNU_GRANT.format("Library General Public License", _LATER.format(2)),
    "lgpl21-grant": _GNU_GRANT.format("Lesser General Public License", _LATER.format("2.1")),
    "lgpl3-grant": _GNU_GRANT.format("Lesser General Public License", _LATER.format(3)),
    "agpl3-grant": _GNU_GRANT.format("Affero General Public License", _LATER.format(3)),
    "agpl3-only-grant": _GNU_GRANT.format("Affero General Public License", "version 3"),
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty"
                    " of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
                 " conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
                  " in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
                   " from this software without specific prior written permission.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided"
                 " that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and"
                  " redistribute it freely, subject to the following restrictions:",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc0-grant": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software"
                 " to the public domain worldwide.",
    "reserved": "All rights reserved.",
}

# Other wordings and layouts of these sentences that are in common use.
WORDINGS = [
    # In the standard header the address stands alone between empty lines; without these, the next sentence follows it.
    ("apache-copy", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("apache-copy", SENTENCES["apache-copy"] + " Unless required by applicable law or agreed to in writing, software distributed under the License is"
                    " distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("gpl2-only-grant", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
                        " version 2 as published by the Free Software Foundation."),
    ("isc-grant", SENTENCES["isc-grant"].replace("and/or", "and")),
]

# What licences are called where a text only names them, beside their SPDX names.
NAMES = {
    "MIT": ["MIT License", "Expat License"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache License v2.0"],
    "GPL-2.0-only": ["GPL-2.0", "GPLv2", "GPL v2", "GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"],
    "GPL-2.0-or-later": ["GPLv2+", "GPL-2.0+", "GNU General Public License, version 2 or later"],
    "GPL-3.0-only": ["GPL-3.0", "GPLv3", "GPL v3", "GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"],
    "GPL-3.0-or-later": ["GPLv3+", "GPL-3.0+", "GNU General Public License, version 3 or later"],
    "LGPL-2.1-only": ["LGPL-2.1", "LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    "LGPL-2.1-or-later": ["LGPL-2.1+", "LGPLv2.1+"],
    "LGPL-3.0-only": ["LGPL-3.0", "LGPLv3", "GNU Lesser General Public License, version 3"],
    "LGPL-3.0-or-later": ["LGPL-3.0+", "LGPLv3+"],
    "AGPL-3.0-only": ["AGPL-3.0", "AGPLv3", "GNU Affero General Public License, version 3"],
    "AGPL-3.0-or-later": ["AGPL-3.0+", "AGPLv3+"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["The Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

# Which sentences, in order and without another known sentence between them, declare a licence (by SPDX name where there is one).
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-only-grant"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("GPL-2.0-only", ["gpl2-only-grant"]),
    ("GPL-2.0-or-later", ["gpl2-grant"]),
    ("LGPL-2.0-or-later", ["lgpl2-grant"]),
    ("LGPL-2.1-or-later", ["lgpl21-grant"]),
    ("LGPL-3.0-or-later", ["lgpl3-grant"]),
    ("AGPL-3.0-only", ["agpl3-only-grant"]),
    ("AGPL-3.0-or-later", ["agpl3-grant"]),
    ("MPL-2.0", ["mpl-grant", "mpl-copy"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("CC0-1.0", ["cc0-grant"]),
    ("all-rights-reserved", ["reserved"]),
    *((name, [f"names-{name}"]) for name in NAMES),
]

# A sentence ends at a mark with space after it, or at a line without letters and digits, such as an empty one in a comment.
# GNU notices begin with the program's own name, "... is free software;", which is cut off there.
# Other grants often follow a copyright line that has no mark at its end.  Space before them is tried once, as a whole: from each of its
# characters on, a long run would take time with the square of its length.
_SENTENCE_END = (r"(?<=[.!?:]|free software;)[\x20\x09-\x0D]+|\n[^\p{L}\p{N}\n]*\n"
                 r"|(?<![\x20\x09-\x0D])[\x20\x09-\x0D]++(?=Licensed under the Apache License|Permission is hereby granted|Permission to use|Redistribution and use)")


_DECLARED = "declared licence"


def _spelled(name: str) -> str:
    """An expression for a licence's name with any space and punctuation between its words."""
    plus = r"\+" if name.endswith("+") else ""
    return r"[^\p{L}\p{N}+]{1,3}".join(re.findall(r"[A-Za-z0-9]+", name)) + plus


def _declarations_apart(text: Column) -> Column:
    """``text`` with each declaration that only names a licence, such as an SPDX tag, turned into a sentence of one form."""
    names = sorted({_spelled(name) for spdx, others in NAMES.items() for name in (spdx, *others)}, key=len, reverse=True)
    name = f"({'|'.join(names)})"
    tag = r"(?:SPDX-License-Identifier|Licen[cs]e)[\x20\t]*:[\x20\t]*"
    words = r"(?<!not )(?:licensed|released|distributed|available|published)[\x20\t\r\n]{1,9}under[\x20\t\r\n]{1,9}(?:the[\x20\t\r\n]{1,9})?(?:terms of the[\x20\t\r\n]{1,9})?"
    # A name that goes on, or that opens a longer grant, is not the end of a declaration.
    ends = r"(?![\p{L}\p{N}+]|[.-][\p{L}\p{N}]|,? or |[\x20\t\r\n]*\(the )"
    stated = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:(?:{tag}|{words}){name}{ends}|(?<=(?:is|are) ){name}[\x20-]licensed(?![\p{{L}}\p{{N}}]))"
    return F.regexp_replace(text, stated, f"\n\n{_DECLARED} $1$2\n\n")


def _normalised(sentence: Column) -> Column:
    """Letters and digits only, in lower case, with single spaces between.  A plus sign, as after a version, reads "or later"."""
    return F.btrim(F.regexp_replace(F.replace(ascii_lower(sentence), F.lit("+"), F.lit(" or later ")), r"[^\p{L}\p{N}]+", " "))


def _known_sentences(spark: SparkSession) -> dict[str, str]:
    """The names of the known sentences by their normalised text.

    They are cut like any text.  Of a sentence that falls into parts, the longest stands for it.
    """
    listed = [*SENTENCES.items(), *WORDINGS]
    listed += [(name, text.replace("http:", "https:")) for name, text in listed if "http:" in text]
    cut = spark.range(1).select(*(F.transform(F.split(F.lit(text), _SENTENCE_END), _normalised).alias(str(i)) for i, (_, text) in enumerate(listed)))
    known = {max(parts, key=len): name for (name, _), parts in zip(listed, cut.first(), strict=True)}
    plain = lambda name: " ".join(re.findall(r"[a-z0-9]+", name.lower().replace("+", " or later ")))
    return known | {f"{_DECLARED} {plain(name)}": f"names-{spdx}" for spdx, others in NAMES.items() for name in (spdx, *others)}


def licenses_found(docs: DataFrame) -> DataFrame:
    """``(doc_id, sentences, licenses)`` for each row of ``docs (doc_id, text)``.

    ``sentences`` names the known sentences in order, ``licenses`` the licences
    whose rules they meet, sorted and each once.  A rule that is part of a longer
    one that is met doesn't count.  Both are empty for texts without any, for
    empty texts and for missing ones.
    """
    texts = _known_sentences(docs.sparkSession)
    known = F.create_map(*chain.from_iterable((F.lit(text), F.lit(name)) for text, name in texts.items()))
    # Most sentences are ruled out by their first word or two, before they are normalised.
    starts = "(?i)^[^\\p{L}\\p{N}]*(" + "|".join(sorted({" ".join(t.split()[:1]) for t in texts})) + ")[^\\p{L}\\p{N}]"
    likely = F.filter(F.split(_declarations_apart(F.coalesce("text", F.lit(""))), _SENTENCE_END), lambda s: s.rlike(starts))
    names = F.filter(F.transform(likely, lambda s: known[_normalised(s)]), lambda name: name.isNotNull())
    rows = docs.select("doc_id", names.alias("sentences")).withColumn("line", F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" ")))
    met = []
    for name, rule in RULES:
        own = f" {' '.join(rule)} "
        longer = [f" {' '.join(other)} " for _, other in RULES if own in f" {' '.join(other)} " and other != rule]
        holds = F.col("line").contains(own)
        for other in longer:
            holds &= ~F.col("line").contains(other)
        met.append(F.when(holds, F.lit(name)))
    return rows.select("doc_id", "sentences", F.array_sort(F.array_distinct(F.array_compact(F.array(*met)))).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document declares or quotes."""
    return licenses_found(read_table(spark, folder, "documents"))
