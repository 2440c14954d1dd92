"""panelcast: a Spark-native engine for region x year air-quality and mortality panels.

The library ingests dirty air-quality and death-rate sources, harmonises their
region keys, aggregates and joins them into one gap-filled panel, builds scaled
lookback windows, trains and scores multi-step recurrent forecasters across
Spark partitions, evaluates what-if scenarios and returns every report as a
DataFrame.

Layout:

* ``panelcast.sources``   readers and writers (Parquet tables, CSV, GeoJSON, specs, models)
* ``panelcast.functions`` Column builders for cleaning and labelling
* ``panelcast.operators`` DataFrame -> DataFrame building blocks (fill, windows, medians, ...)
* ``panelcast.plans``     end-to-end jobs taking ``(spark, base_dir)``
* ``panelcast.model``     the recurrent forecaster: NumPy kernel plus Spark training and scoring
* ``panelcast.streaming`` Structured Streaming versions of the reading aggregates
"""

__version__ = "0.1.0"
