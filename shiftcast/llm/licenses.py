"""License notices in documents, told apart by how well each license's wording compresses them."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How far a block reaches in lines or sentences longer than that, before and after the name.
BLOCK_CHARS = 200
#: The least share of compressed size that a license's wording must save of a text without a name.
LEAST_SAVED = 0.3
#: Of blocks up to this length, the ranking is kept for when they come again.
LONGEST_KEPT = 2000


class License(NamedTuple):
    """A license: the wording to compress with, and names of which a notice must have one.

    Names are regular expressions in which a space stands for whatever parts two words,
    line breaks and comment signs included.  ``terms`` is there for licenses that are also
    found by their wording alone: it tells apart those that share most of it.
    """

    license_id: str
    text: str
    names: tuple[str, ...]
    terms: str = ""


def gnu_names(kind: str, short: str, version: int | str) -> tuple[str, ...]:
    """What the given version of a GNU license is called."""
    long = f"gnu {kind}general public license( {short})?"
    return (
        f"{long}( as published by the free software foundation)?( either)? version {version}",
        rf"{long},?\x20v?{version}",
        f"version {version}( 0)? of the (gnu )?{kind}general public license",
        rf"{short}( version )?[-\x20]?(v[.]?\x20?)?{version}",
    )


#: Passages that show a license's text where its name isn't given.
PASSAGES = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "without restriction including without limitation the rights to use copy modify",
    "this permission notice shall be included in all copies",
    "permission to use copy modify (and or )?distribute this software",
    "redistribution and use in source and binary forms with or without modification are permitted",
    "redistributions of source code must retain",
)
#: Words before a license's name that deny it.
DENIALS = frozenset("not no never nor neither isn aren non except unlike without instead rather".split())
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)

LICENSES = (
    License(
        "MIT",
        f"Released under the MIT License. Licensed under the MIT License. {MIT_GRANT}, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ("mit license(?! 0)", r"license[\"':=\x20]{1,6}mit(?! 0| no attribution)", "licensed under( the)? mit(?! 0| no attribution)"),
        "^(?!.* furnished to do so (?!subject|provided))",
    ),
    License(
        "MIT-0",
        f"MIT No Attribution. Licensed under the MIT-0 License. {MIT_GRANT}.",
        ("mit-0", "mit no attribution"),
        "^(?=.* furnished to do so (?!subject|provided))",
    ),
    License(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache( software)? license( version | v ?| )2 0", "apache( software)? license version 2", "apache 2( 0)? license", "apache-2[.]0"),
    ),
    License(
        "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2. This program is free software; you can redistribute it and/or "
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License.",
        gnu_names("", "gpl", 2),
    ),
    License(
        "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3. This program is free software: you can redistribute it and/or "
        "modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License.",
        gnu_names("", "gpl", 3),
    ),
    License(
        "LGPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 3. This library is distributed under the terms of the LGPL.",
        gnu_names("lesser ", "lgpl", 3),
    ),
    License(
        "LGPL-2.1",
        "Licensed under the GNU Lesser General Public License, version 2.1. This library is free software; you can redistribute it and/or modify it.",
        gnu_names("lesser ", "lgpl", "2 1"),
    ),
    License(
        "AGPL-3.0",
        "Licensed under the GNU Affero General Public License, version 3. This program is distributed under the terms of the AGPL.",
        gnu_names("affero ", "agpl", 3),
    ),
    License(
        "BSD-2-Clause",
        f"Licensed under the BSD 2-Clause License. {BSD_CONDITIONS}",
        ("bsd 2 clause", "(2|two) clause bsd", "simplified bsd license"),
        "^(?=.* redistributions )(?!.* (neither the name|endorse or promote|all advertising materials))",
    ),
    License(
        "BSD-3-Clause",
        f"Licensed under the BSD 3-Clause License. {BSD_CONDITIONS}{NO_ENDORSEMENT}",
        ("bsd 3 clause", "(3|three) clause bsd", "(new|modified) bsd license"),
        "^(?!.* all advertising materials)((?=.* (neither the name|endorse or promote))|(?!.* redistributions ))",
    ),
    License(
        "BSD-4-Clause",
        f"Licensed under the BSD 4-Clause License. {BSD_CONDITIONS} All advertising materials mentioning features or use of this software must "
        f"display the following acknowledgement.{NO_ENDORSEMENT}",
        ("bsd 4 clause", "(4|four) clause bsd"),
        "^(?=.* all advertising materials)",
    ),
    License(
        "ISC",
        "Licensed under the ISC License. Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("isc license", r"license[\"':=\x20]{1,6}isc", "licensed under( the)? isc"),
        "^(?=.* with or without fee )",
    ),
    License(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license( mpl)?( version | v ?| )2 0", "mpl( version | v ?| )?2 0"),
    ),
    License("CC-BY-4.0", "Licensed under CC BY 4.0. Creative Commons Attribution 4.0 International License.", ("cc by 4 0", "creative commons attribution 4 0")),
    License("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0. Creative Commons Attribution-ShareAlike 4.0 International License.", ("cc by sa 4 0", "creative commons attribution sharealike 4 0")),
    License("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0. Creative Commons Attribution-NonCommercial 4.0 International License.", ("cc by nc 4 0", "creative commons attribution noncommercial 4 0")),
    License(
        "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-SA 4.0. Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        ("cc by nc sa 4 0", "creative commons attribution noncommercial sharealike 4 0"),
    ),
    License("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal.", ("cc ?0 1 0", "cc ?0 universal")),
)

BREAK = re.compile(r"(?<=[.!?])\s|\n")
TERMS_END = re.compile(r"(?i)(this|the)\s+software\s+is\s+provided|permission\s+is\s+hereby\s+granted|redistribution\s+and\s+use\s+in")
#: An SPDX line's expression: identifiers joined by operators, maybe in brackets.
SPDX = r"spdx-license-identifier:[\x20\t(]*[a-zA-Z0-9.+-]+([\x20\t)]+(and|or|with)[\x20\t(]+[a-zA-Z0-9.+-]+)*"


def wording(text: str) -> str:
    """Lower-case words and numbers with single spaces between and around them."""
    return f" {' '.join(re.findall(r'[a-z0-9]+', text.lower()))} "


def any_of(names: Iterable[str]) -> str:
    """A regular expression, for Python and Java alike, that finds any of the names as whole words."""
    found = "|".join(names).replace("license", "licen[sc]e").replace(" ", "(?:[^a-zA-Z0-9]++)")
    return f"(?<![a-zA-Z0-9])(?:{found})(?![a-zA-Z0-9])"


def cue(licenses: tuple[License, ...]) -> str:
    """What every document with a notice matches."""
    return "(?i)" + any_of([SPDX, *PASSAGES, *dict.fromkeys(name for x in licenses for name in x.names)])


class Recognizer:
    """Compresses the text around licenses' names and typical passages with each license's wording as a raw dictionary."""

    def __init__(self, licenses: tuple[License, ...]):
        self.licenses = licenses
        self.by_id = {x.license_id.lower(): x for x in licenses}
        self.cue = re.compile(cue(licenses), re.ASCII)
        self.passage = re.compile("(?i)" + any_of(PASSAGES), re.ASCII)
        self.names = [(x, re.compile("(?i)" + any_of(x.names), re.ASCII)) for x in licenses]
        self.words = [set(wording(x.text).split()) for x in licenses]
        self.legal = set().union(*(words for x, words in zip(licenses, self.words) if x.terms))
        self.plain = self._compressor(None)
        self.primed = [self._compressor(x.text.encode()) for x in licenses]
        self.kept = lru_cache(maxsize=10_000)(self._ranked)

    @staticmethod
    def _compressor(raw: bytes | None) -> zstandard.ZstdCompressor:
        given = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if raw else None
        return zstandard.ZstdCompressor(level=19, dict_data=given, write_content_size=False, write_checksum=False)

    def _ranked(self, block: str) -> list[tuple[License, float, int]]:
        """All licenses, the best first, with the share of bytes saved and the number of words that the wording lacks."""
        raw, words = block.encode("utf-8", "surrogatepass"), set(wording(block).split())
        alone = len(self.plain.compress(raw))
        saved = [(x, 1 - len(c.compress(raw)) / alone, len(words - own)) for c, x, own in zip(self.primed, self.licenses, self.words)]
        return sorted(saved, key=lambda s: (-s[1], s[2], s[0].license_id))

    def ranked(self, block: str) -> list[tuple[License, float, int]]:
        return self.kept(block) if len(block) <= LONGEST_KEPT else self._ranked(block)

    def named(self, name: str) -> set[str]:
        """Ids of the licenses that a name or an SPDX line stands for."""
        if name[:5].lower() == "spdx-":
            ids = (re.sub(r"(-only|-or-later|\+)?\.?$", "", x) for x in re.findall(r"[a-z0-9.+-]+", name.partition(":")[2].lower()))
            return {self.by_id[x].license_id for x in ids if x in self.by_id}
        return {x.license_id for x, names in self.names if names.fullmatch(name)}

    def text_end(self, text: str, start: int) -> int:
        """Where a license's text ends that goes on at ``start``: before its disclaimer, before another's opening, or
        before the first sentence or line most of whose words no license text has."""
        stop = TERMS_END.search(text, start)
        last = stop.start() if stop else len(text)
        while start < last:
            found = BREAK.search(text, start, last)
            end = found.start() if found else last
            words = wording(text[start:end]).split()
            if len(words) > 2 and 2 * sum(w in self.legal for w in words) < len(words):
                break
            start = found.end() if found else last
        return len(text[:start].rstrip()) if start < len(text) else len(text.rstrip())

    def blocks(self, text: str) -> Iterator[tuple[int, int, set[str] | None]]:
        """Start and end of each candidate block, with the licenses that it names.

        A block is the sentence or line around a name.  Where a passage shows a license's
        text, it is that whole text and names nothing.  Names that are denied don't count.
        """
        start, end, ids = 0, -1, set()
        for found in self.cue.finditer(text):
            if found.end() <= end and ids is None:
                continue
            left = max(0, found.start() - BLOCK_CHARS)
            first = max((x.end() for x in BREAK.finditer(text, left, found.start())), default=left)
            whole = self.passage.fullmatch(found.group())
            named = None if whole else self.named(found.group())
            if named and DENIALS & set(wording(text[first : found.start()]).split()[-6:]):
                continue
            if not whole and ids is not None and found.end() <= end:
                ids |= named
                continue
            if ids is None or ids:
                yield start, min(end, found.start()) if whole else end, ids
            start, ids = min(max(first, end), found.start()), named
            if whole:
                end = max(found.end(), self.text_end(text, found.end()))
            else:
                right = BREAK.search(text, found.end(), found.end() + BLOCK_CHARS)
                end = right.start() if right else min(len(text), found.end() + BLOCK_CHARS)
        if end > 0 and (ids is None or ids):
            yield start, end, ids

    def notices(self, text: str) -> Iterator[tuple[int, int, str, str, float, int]]:
        """Start, length and text of each block with each license that it grants, the best compressed first."""
        for start, end, ids in self.blocks(text):
            block = text[start:end]
            for license, saved, other_words in self.ranked(block):
                if ids is None and saved < LEAST_SAVED:
                    break
                if license.license_id in ids if ids is not None else license.terms and re.search(license.terms, wording(block)):
                    yield start, end - start, block, license.license_id, saved, other_words
                    if ids is None:
                        break


def scan_licenses(docs: DataFrame, licenses: tuple[License, ...] = LICENSES) -> DataFrame:
    """Every license notice in ``docs(doc_id, text)``: one row per block and license.

    Columns: ``doc_id``, ``start`` and ``length`` of the block in characters,
    ``block``, ``license_id``, ``saved`` (the share of the block's compressed size that
    the license's wording saves) and ``other_words`` (words that the wording lacks).

    Names and typical passages pick the blocks to look at.  Each block is compressed with
    every license's wording as dictionary, which ranks the licenses.  For a license's text
    without a name, the best counts that saves enough and whose words agree: they tell
    apart licenses that share most of their text, as MIT and MIT-0 or the BSD licenses
    do.  Of one that stops at the opening, MIT or BSD-3-Clause is taken.  A short notice,
    in which there is little to save, needs a license's exact name that the words before
    it don't deny.  Null and empty texts and texts without a notice give no rows.
    """

    def scan(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recognizer = Recognizer(licenses)
        for part in parts:
            rows = [(doc_id, *found) for doc_id, text in zip(part["doc_id"], part["text"]) for found in recognizer.notices(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "block", "license_id", "saved", "other_words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, block string, license_id string, saved double, other_words long"
    return docs.where(F.col("text").rlike(cue(licenses))).select("doc_id", "text").mapInPandas(scan, schema)
