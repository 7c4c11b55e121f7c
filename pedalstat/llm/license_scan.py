"""Find licence notices in documents.

A notice is looked for in windows of twice its own length that overlap by
half, so that any copy lies whole in one of them. A notice and a window are
compared by the minimum of their shingle hashes in each of ``BANDS`` bands.
With 80% of a notice in a window their similarity is at least 0.36, and the
chance that no band agrees is under one in 40,000. Where one agrees, the
shingles of notice and window are compared exactly.

A window can only agree in a band if it holds the notice's minimum there. So
documents are first searched for those few hashes, and windows are formed
around them alone. Everything runs in Spark functions, without a shuffle of
texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalstat.llm.runtime import read_table
from pedalstat.llm.shingles import own_shingles, shingle_hashes, short_lengths

BANDS = 24
#: Text of the notices in a search, at most, as they are broadcast.
MAX_NOTICE_BYTES = 4 << 20

#: Licence names with the usual wording of a notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("All-Rights-Reserved", "All rights reserved."),
]


def licence_notices(docs: DataFrame, notices: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, licence, n_shared, n_shingles``: the licences whose notice a document holds.

    ``notices`` has the columns ``licence`` and ``notice``. A document holds a
    notice if one of its windows has ``percent`` of the notice's distinct
    ``width``-word shingles; the fullest copy of each licence is reported.
    A notice of fewer words is one shingle of its own length. Blank and null
    texts match nothing. Equal ids count as one document.
    """
    size, shorter = notices.agg(F.sum(F.octet_length("notice")), short_lengths(F.col("notice"), width)).first()
    if (size or 0) > MAX_NOTICE_BYTES:
        raise ValueError(f"notices hold {size} bytes, and {MAX_NOTICE_BYTES} can be searched for at a time")
    wanted = (notices.withColumn("wanted", own_shingles(F.col("notice"), width))
              .where("size(wanted) > 0").withColumn("minima", _band_minima(F.col("wanted")))
              .withColumn("first", F.explode(F.array_distinct(F.transform("minima", lambda m: m["shingle"])))))
    held = docs.select(F.col(id_column).alias("doc_id"), shingle_hashes(F.col(text_column), width, sorted(shorter)).alias("held"))
    step = F.size("wanted")
    # the outer form keeps the planner from making the shingles twice, once to test for empty arrays
    hits = (held.select("doc_id", "held", F.posexplode_outer("held").alias("place", "shingle"))
            .join(F.broadcast(wanted), F.col("shingle") == F.col("first"))
            .withColumn("part", F.floor(F.col("place") / step).cast("int"))
            # the place lies in the window that starts with its part, and in the one before
            .withColumn("part", F.explode(F.array_distinct(F.array("part", F.greatest(F.col("part") - 1, F.lit(0))))))
            .withColumn("window", F.slice("held", F.col("part") * step + 1, 2 * step)))
    agree = F.arrays_overlap(F.col("minima"), _band_minima(F.col("window")))
    shared = F.size(F.array_intersect("wanted", "window")).cast("long")
    return (hits.where(agree).select("doc_id", "licence", shared.alias("n_shared"), step.cast("long").alias("n_shingles"))
            .where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
            .groupBy("doc_id", "licence").agg(F.max(F.struct("n_shared", "n_shingles")).alias("best"))
            .select("doc_id", "licence", "best.*"))


def _band_minima(shingles):
    """For each band, the shingle whose hash with the band's number is the smallest."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.array_min(F.transform(shingles, lambda s: F.struct(
            F.xxhash64(s, band).alias("rank"), s.alias("shingle")))))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, out of ``NOTICES``."""
    notices = spark.createDataFrame(NOTICES, "licence string, notice string")
    return licence_notices(read_table(spark, data_dir, "documents"), notices)
