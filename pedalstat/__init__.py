"""pedalstat: trip and rider analytics on Spark.

A library of lazy DataFrame operators and end-to-end jobs for a bike-share
trip export and its rider registry: loading with explicit schemas, cleaning
and station correction, data-quality profiling, binning and distributions,
and per-group statistical inference (t intervals, Welch and exact binomial
tests, power curves, one-way ANOVA with Tukey comparisons, bootstrap
intervals). Every job is expressed with the DataFrame API so Catalyst plans
it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
