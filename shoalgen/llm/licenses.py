"""Licence notices in texts, by MinHash over overlapping windows.

Texts and notices are read as lower-case words of letters and digits and then
as shingles of five words. Overlapping windows of four shingles are hashed into
bands; a window that shares a band with a notice retrieves it, and the notice
counts if at least 80 % of its shingles are in the text.

Windows start at every second shingle, so any five shingles in a row hold a
whole window. A text that has 80 % of a notice's shingles has five of them in a
row, or all of them, since one changed word takes five shingles: such a window
is equal to one of the notice's and shares every band with it. Notices of fewer
than six shingles are retrieved by windows of one shingle. All of it is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoalgen.llm.quality import let

SHINGLE = 5
WINDOW = 4
STRIDE = 2
SIMILARITY = 0.8
# One pair of hash functions for each band: a value's rank is its bits exclusive-or these numbers.
BANDS = [(0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179), (0x3C6EF372FE94F82B, 0x6A09E667F3BCC908)]

# Usual notices, by SPDX identifier.
NOTICES: list[tuple[str, str]] = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                         "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                         "License, or (at your option) any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
]


def _shingles(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return let(words, lambda own: F.when(F.size(own) < SHINGLE, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(own) - SHINGLE), lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(SHINGLE)]))))


def _bands(shingles: Column, stride: int) -> Column:
    """Band keys of the windows that start at every ``stride``-th shingle."""
    def window(i: Column) -> Column:
        own = [F.get(shingles, i + k) for k in range(WINDOW)]
        return F.array(*[F.xxhash64(F.lit(b), *[F.least(*[x.bitwiseXOR(F.lit(s)) for x in own]) for s in seeds])
                         for b, seeds in enumerate(BANDS)])

    return F.when(F.size(shingles) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.flatten(F.transform(F.sequence(F.lit(0), F.size(shingles) - WINDOW, F.lit(stride)), window)))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with ``licenses``: for each licence whose notice is in the text, its
    name and the best share of a notice's shingles that the text has, by name.

    Null and empty texts, texts of under five words and an empty list of notices
    give empty lists. A notice needs five words at least. A column named
    ``licenses`` in ``docs`` gives way.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(name, text) for name, text in notices], "license string, text string")
    rows = (known.select("license", F.array_distinct(_shingles(F.col("text"))).alias("own"), _shingles(F.col("text")).alias("all"))
            .select("license", "own", F.when(F.size("all") < SHINGLE + 1, F.array().cast("array<bigint>"))
                    .otherwise(_bands(F.col("all"), 1)).alias("bands")).collect())
    if short := [r["license"] for r in rows if not r["own"]]:
        raise ValueError(f"notices of fewer than {SHINGLE} words: {short}")
    longs = lambda values: F.array(*[F.lit(v) for v in values]).cast("array<bigint>")
    single = longs(sorted({v for r in rows if not r["bands"] for v in r["own"]}))
    banded = longs(sorted({v for r in rows for v in r["bands"]}))
    none = F.array().cast("array<struct<license:string,share:double>>")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "licenses"]
    if not rows:
        return docs.select(*kept, none.alias("licenses"))

    def matches(shingles: Column) -> Column:
        def retrieved(bands: Column) -> Column:
            found = [F.when(F.arrays_overlap(bands, longs(r["bands"])) if r["bands"] else F.arrays_overlap(shingles, longs(r["own"])),
                            F.struct(F.lit(r["license"]).alias("license"),
                                     (F.size(F.array_intersect(longs(r["own"]), shingles)) / len(r["own"])).alias("share")))
                     for r in rows]
            whole = F.filter(F.array(*found), lambda m: m.isNotNull() & (m["share"] >= similarity))
            best = F.filter(whole, lambda m: ~F.exists(whole, lambda o: (o["license"] == m["license"]) & (o["share"] > m["share"])))
            return F.when(F.arrays_overlap(bands, banded) | F.arrays_overlap(shingles, single),
                          F.array_sort(F.array_distinct(best))).otherwise(none)
        return let(_bands(shingles, STRIDE), retrieved)

    return docs.select(*kept, let(_shingles(F.coalesce("text", F.lit(""))), matches).alias("licenses"))
