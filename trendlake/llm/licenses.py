"""Detect licence notices through a positional index of their rare words.

Each known notice is indexed by its words and their places. Document counts over the whole corpus
tell which of the licence words in a file are rarest; each of their occurrences votes for the place
at which a notice would begin. Places on which enough rare words agree are candidates, and
a candidate counts once the notice's mandatory phrase stands there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.llm.support import cut

# Phrases that name a licence by themselves: (words, label, which word is looked up).
PHRASES = (("under the mit license", "mit", "mit"), ("apache license version 2", "apache-2", "apache"), ("cc by nc", "cc-by-nc", "cc"))

# Openings of public licence notices: (label, notice, phrase that must be there). A licence may have several.
NOTICES = (
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is", "fee is hereby granted the software is provided"),
    ("agpl-3", "gnu affero general public license version 3", "affero general public license"),
    ("boost", "boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("cc0", "creative commons zero public domain dedication", "public domain dedication"),
    ("cc0", "cc0 1 0 universal public domain dedication", "universal public domain dedication"),
    ("epl-2", "made available under the terms of the eclipse public license 2 0", "eclipse public license"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", "fee is hereby granted provided that the above copyright notice"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files to deal in the software without restriction", "free of charge to any person obtaining a copy"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages", "in no event will the authors be held liable"),
)
# Creative Commons licences are named by what they ask for; where one name begins another, the longer one counts.
NOTICES += tuple((label, *[f"creative commons attribution{terms}"] * 2) for label, terms in (
    ("cc-by", ""), ("cc-by-sa", " sharealike"), ("cc-by-nd", " noderivatives"), ("cc-by-nc", " noncommercial"),
    ("cc-by-nc-sa", " noncommercial sharealike"), ("cc-by-nc-nd", " noncommercial noderivatives")))
# What source files say instead of the licence's name and version in one piece.
FILE_HEADER = "gnu general public license as published by the free software foundation"
NOTICES += tuple((f"gpl-{n}", *[f"{FILE_HEADER} {either}version {n}"] * 2) for n in (2, 3) for either in ("", "either "))
RARE_WORDS = 4
MIN_AGREEING = 2
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _stands(words: Column, at: Column, phrase: str, anchor: str) -> Column:
    """Whether ``phrase`` stands in ``words`` so that its word ``anchor`` is at index ``at``."""
    parts = phrase.split()
    before = parts.index(anchor)
    return (at >= before) & (F.slice(words, F.greatest(at - before + 1, F.lit(1)), len(parts)) == F.array(*map(F.lit, parts)))


def _anchor(notice: str, phrase: str) -> str:
    """The longest word of a mandatory phrase: found in the file, it is where the phrase is checked."""
    return max(phrase.split(), key=len)


def _hits(words: Column) -> Column:
    """Places of licence words in a list of words, with what phrase each place completes."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split() if len(w) > 3} | {a for _, _, a in PHRASES})

    def hit(ws: Column, w: Column, i: Column) -> Column:
        base = F.coalesce(*[F.when((w == anchor) & _stands(ws, i, phrase, anchor), F.lit(label)) for phrase, label, anchor in PHRASES])
        checked = F.array_compact(F.array(*[
            F.when((w == _anchor(notice, phrase)) & _stands(ws, i, phrase, _anchor(notice, phrase)), F.lit(number))
            for number, (_, notice, phrase) in enumerate(NOTICES)]))
        return F.when(w.isin(vocabulary), F.struct(w.alias("w"), i.cast("long").alias("i"), base.alias("base"), checked.alias("phrases")))

    # The list is bound to a variable, so the text is split once and not again for each word.
    return F.transform(F.array(words), lambda ws: F.struct(
        (F.size(ws) - F.when(F.get(ws, F.lit(0)) == "", 1).otherwise(0) - F.when(
            (F.size(ws) > 1) & (F.element_at(ws, -1) == ""), 1).otherwise(0)).cast("long").alias("n_words"),
        F.when(F.get(ws, F.lit(0)) == "", 1).otherwise(0).alias("skip"),
        F.array_compact(F.transform(ws, lambda w, i: hit(ws, w, i))).alias("hits")))[0]


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    Words are runs of digits, letters and non-ASCII characters, lower-cased in A-Z and counted from
    0. n_base, first_word, last_word and base_labels tell where the PHRASES stand; labels also has
    the notices found by the index. The score is 1 where a phrase stands, else the best share of a
    notice's rare words that agree on its place. NULL and empty texts have 0 words and no labels.
    Whole texts are read once; only places of licence words go on from there.
    """
    words = F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), NOT_WORDS)
    read = cut(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), _hits(words).alias("h")).select(
        "row", "doc_id", "h.n_words", F.transform("h.hits", lambda x: x.withField("i", x["i"] - F.col("h.skip"))).alias("hits")))
    places = read.where(F.size("hits") > 0).select("row", F.explode("hits").alias("x")).select("row", "x.*")
    seen = places.groupBy("w").agg(F.count_distinct("row").alias("docs"))
    postings = docs.sparkSession.createDataFrame(
        [(number, w, i) for number, (_, notice, _) in enumerate(NOTICES) for i, w in enumerate(notice.split()) if len(w) > 3],
        "notice int, w string, at int")
    # Of each notice's words that a file holds, the rarest in the corpus are looked up. The index is
    # as small as the list of notices.
    rarity = F.broadcast(postings.select("notice", "w").distinct().join(seen, "w"))
    rank = F.row_number().over(Window.partitionBy("row", "notice").orderBy("docs", "w"))
    rarest = places.select("row", "w").distinct().join(rarity, "w").withColumn("r", rank).where(F.col("r") <= RARE_WORDS)
    votes = places.select("row", "w", "i").join(rarest.select("row", "notice", "w"), ["row", "w"]).join(
        F.broadcast(postings), ["notice", "w"]).groupBy("row", "notice", (F.col("i") - F.col("at")).alias("start")).agg(
        F.count_distinct("w").alias("agree")).where(F.col("agree") >= MIN_AGREEING)
    checked = places.select("row", "i", F.explode("phrases").alias("notice")).select(
        "row", "notice", (F.col("i") - _offsets()).alias("start")).distinct()
    of_notice = lambda values: F.get(F.array(*map(F.lit, values)), F.col("notice"))
    # Of the notices that begin at one place, the most specific one counts.
    specific = votes.join(checked, ["row", "notice", "start"]).groupBy("row", "start").agg(
        F.max_by(of_notice([label for label, _, _ in NOTICES]), of_notice([len(phrase) for _, _, phrase in NOTICES])).alias("label"),
        F.max("agree").alias("agree"))
    notices = specific.groupBy("row").agg(F.collect_set("label").alias("found"), F.max(F.col("agree") / RARE_WORDS).alias("share"))
    based = F.filter("hits", lambda x: x["base"].isNotNull())
    labels = F.array_distinct(F.transform(based, lambda x: x["base"]))
    listed = lambda c: F.array_join(F.array_sort(c), ",")
    return read.join(notices, "row", "left").select(
        "doc_id", "n_words", F.size(based).cast("long").alias("n_base"),
        F.array_min(_starts(based)).alias("first_word"), F.array_max(_starts(based)).alias("last_word"),
        listed(labels).alias("base_labels"),
        listed(F.array_union(labels, F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(based) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _starts(based: Column) -> Column:
    """Where the phrases begin, from the places of their looked-up words."""
    before = F.create_map(*[F.lit(x) for phrase, label, anchor in PHRASES for x in (label, phrase.split().index(anchor))])
    return F.transform(based, lambda x: x["i"] - F.element_at(before, x["base"]))


def _offsets() -> Column:
    """How far into its notice the checked word stands."""
    def place(notice: str, phrase: str) -> int:
        start = f" {notice} ".index(f" {phrase} ")
        return len(notice[:start].split()) + phrase.split().index(_anchor(notice, phrase))
    return F.get(F.array(*[F.lit(place(notice, phrase)) for _, notice, phrase in NOTICES]), F.col("notice"))
