"""Licences named in texts: fixed phrases, and passages that contain a licence's wording.

The wording is found by a set-similarity join between blocks of the text and
templates: a block matches when it holds a given share of a template's distinct
words and, as many licences are granted in nearly the same words, the name that
tells this one from the others. All words of the templates are ordered by the number of documents that
have them, rarest first. A block can only match if it has one of a template's
first few words in this order, if it has enough of the templates' words at all,
and if enough of them come after the first shared one. Only blocks that pass
these filters are compared in full, and none that matches is missed.

The templates are few and fixed, so the join needs no shuffle: each text is
compared where it is read, with SQL functions alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berth.llm.exact_copies import lower_ascii

#: Runs of these characters are words: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences by which licences are granted, with the label each stands for.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("apache", "licensed under the apache license version 2 0"),
    ("mpl", "licensed under the mozilla public license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
#: What tells a licence from those with nearly the same wording: patterns of whole words, one space between them.
NAMES = {
    "mit": "person obtaining|associated documentation",
    "boost": "person or organization|accompanying documentation",
    "isc": "with or without fee",
    "bsd": "source and binary forms",
    "apache": "apache",
    "gpl": "gnu",
    "mpl": "mozilla",
    "cc-by": "(cc by|commons attribution) [0-9]+",
    "cc-by-nc": "nc|noncommercial|non commercial",
    "cc-by-sa": "sa|sharealike|share alike",
}
#: Words from one block's start to the next's, more if a template is longer; a block is twice as long, so no
#: shorter passage is cut by all blocks.
STRIDE = 32


def _words(text_col: str) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), 0)


def _places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand consecutively, from 0."""
    *before, last = phrase.split()

    def start(word: Column, i: Column) -> Column:
        fits = word == last
        for back, other in enumerate(reversed(before), 1):
            fits = fits & (i >= back) & (F.get(words, i - back) == other)
        return F.when(fits, i - len(before))

    return F.filter(F.transform(words, start), lambda x: x.isNotNull())


def _matches(words: Column, order: list[str], templates: list[tuple[str, str]], names: dict[str, str], threshold: float) -> Column:
    """(label, first_word, containment) of every block and template that match."""
    stride = max(STRIDE, *(len(text.split()) for _, text in templates))
    rank = {w: i for i, w in enumerate(order)}
    ranked = F.create_map(*(F.lit(x) for pair in rank.items() for x in pair))
    wanted = [(label, sorted({rank[w] for w in text.split()})) for label, text in templates]
    need = [math.ceil(threshold * len(t) - 1e-9) for _, t in wanted]
    # A block that misses the first len - need + 1 words has too few others left.
    heads = [t[: len(t) - n + 1] for (_, t), n in zip(wanted, need, strict=True)]
    rare = sorted({order[r] for head in heads for r in head})
    at = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), i)), lambda x: x.isNotNull())
    number = lambda i: F.floor(i / stride).cast("int")
    numbers = F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(number(i), F.greatest(number(i) - 1, F.lit(0))))))

    def block(n: Column) -> Column:
        distinct = F.array_distinct(F.slice(words, n * stride + 1, 2 * stride))
        known = F.filter(F.transform(distinct, lambda w: ranked[w]), lambda r: r.isNotNull())
        return F.struct((n * stride).alias("first_word"), F.array_sort(known).alias("ranks"))

    def named(b: Column, label: str) -> Column:
        if label not in names:
            return F.lit(True)
        return F.array_join(F.slice(words, b["first_word"] + 1, 2 * stride), " ").rlike(f"(^| )({names[label]})( |$)")

    def compare(b: Column) -> Column:
        found = []
        for (label, template), n, head in zip(wanted, need, heads, strict=True):
            ours = b["ranks"]
            shared = F.array_intersect(ours, F.array(*map(F.lit, head)))
            # Words of the block from the first shared one on, of which the match has to consist.
            left = F.size(ours) - F.array_position(ours, F.get(shared, F.lit(0))) + 1
            both = F.size(F.array_intersect(ours, F.array(*map(F.lit, template))))
            passes = (F.size(ours) >= n) & (F.size(shared) > 0) & (left >= n)
            found.append(F.when(passes & (both >= n) & named(b, label), F.struct(F.lit(label).alias("label"), b["first_word"].alias("first_word"), (both / len(template)).alias("containment"))))
        return F.filter(F.array(*found), lambda x: x.isNotNull())

    return F.flatten(F.transform(F.transform(numbers, block), compare))


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    names: dict[str, str] = NAMES,
) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score, matches) of every row.

    ``n_base`` counts all places of the phrases; ``first_word`` and ``last_word``
    are the first and last word, from 0, at which one starts, or null.
    ``base_labels`` are the phrases' labels and ``labels`` these with the
    templates' that match, both sorted and joined by commas. ``score`` is the
    largest share of a matching template's words found in a block, else 0.
    ``matches`` lists the blocks. A template of a label in ``names`` matches only
    blocks in which that pattern occurs. A null text counts as empty; repeated rows are
    scanned as often as they occur. Templates may be of any length.
    """
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    # One count per word of the templates, over all documents.
    counts = dict(
        docs.select(F.explode(F.array_intersect(_words(text_col), F.array(*map(F.lit, vocabulary)))).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    words = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    last_words = sorted({p.split()[-1] for p in phrases})
    none = F.array().cast("array<int>")
    places = {p: F.when(F.arrays_overlap("words", F.array(*map(F.lit, last_words))), _places(F.col("words"), p)).otherwise(none) for p in phrases}
    found = words.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.struct(*(x.alias(f"p{i}") for i, x in enumerate(places.values()))).alias("places"),
        _matches(F.col("words"), order, templates, names, threshold).alias("matches"),
    )
    each = [F.col(f"places.p{i}") for i in range(len(phrases))]
    starts = F.concat(*each)
    base = F.filter(F.array(*(F.when(F.size(x) > 0, label) for x, label in zip(each, phrases.values(), strict=True))), lambda x: x.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.col("matches.label"))).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
        "matches",
    )
