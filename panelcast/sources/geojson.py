"""Region boundaries from GeoJSON feature collections.

Each feature becomes one row ``(feature_id, region_name, geometry)`` with
the geometry kept as its JSON text; matching regions needs only the name,
so no spatial type is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.store import table_path, write_parquet
from panelcast.sources.tables import read_table

def scan_geojson(spark: SparkSession, path: str, name_key: str = "name") -> DataFrame:
    """``feature_id, region_name, geometry`` of each named feature of the collections under ``path``."""
    texts = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    return boundary_features(texts, name_key).select("feature_id", "region_name", "geometry")


def write_geojson(shapes: DataFrame, path: str, name_key: str = "name") -> None:
    """Write ``(feature_id, region_name, geometry)`` rows as one GeoJSON feature collection.

    Boundaries are a small dimension (one row per region), so they go into a
    single document in one file, the form GeoJSON readers expect.
    """
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("feature_id").alias("id"),
        F.create_map(F.lit(name_key), F.col("region_name")).alias("properties"),
        F.parse_json(F.col("geometry")).alias("geometry"),
    )
    collection = shapes.agg(F.collect_list(feature).alias("features"))
    out = collection.select(F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), "features")).alias("value"))
    out.coalesce(1).write.mode("overwrite").text(path)


def boundary_features(files: DataFrame, name_key: str = "name") -> DataFrame:
    """Named features with their extent from ``files(file_name, content)``, each content a GeoJSON file.

    Returns ``file_name, feature_id, region_name, geometry, n_points, west,
    east, south, north``.  Texts that are not whole JSON documents or hold no
    feature collection give no rows; nor do features whose name is not text.
    """
    features = readable_collections(files).select("file_name", F.explode(F.expr("try_variant_get(document, '$[0].features', 'array<variant>')")).alias("f"))
    part = lambda path, kind: F.expr(f"try_variant_get(f, '{path}', '{kind}')")
    shape = part("$.geometry", "variant")
    named = features.where(F.schema_of_variant(part(f"$.properties.{name_key}", "variant")) == "STRING").select(
        "file_name", part("$.id", "string").alias("feature_id"), part(f"$.properties.{name_key}", "string").alias("region_name"),
        F.when(F.schema_of_variant(shape) != "VOID", F.to_json(shape)).alias("geometry"),
        F.to_json(part("$.geometry.coordinates", "variant")).alias("places"),
    )
    # Collections of geometries have no coordinates of their own; a bounding box is no position.
    places = F.coalesce("places", F.regexp_replace("geometry", r'"bbox":\[[^\]]*\],?', ""))
    # A position is an innermost array; members other than its first two numbers (heights) are passed over.
    position = F.lit(r"\[([^\[\],]+),([^\[\],]+)[^\[\]]*\]")
    numbers = lambda group: F.transform(F.regexp_extract_all(places, position, F.lit(group)), lambda x: x.cast("double"))
    named = named.withColumns({"xs": numbers(1), "ys": numbers(2)})
    return named.select(
        "file_name", "feature_id", "region_name", "geometry", F.when(F.col("xs").isNotNull(), F.size("xs")).cast("long").alias("n_points"),
        F.array_min("xs").alias("west"), F.array_max("xs").alias("east"), F.array_min("ys").alias("south"), F.array_max("ys").alias("north"),
    )


def readable_collections(files: DataFrame) -> DataFrame:
    """``file_name, document`` of the files that hold one feature collection and nothing else, as the first of two members.

    Spark's parser stops where a document ends and ignores what follows.  So the
    text is parsed within a larger document that ends with the text's digest.
    """
    end = F.sha2("content", 256)
    whole = F.concat(F.lit("["), "content", F.lit(',"'), end, F.lit('"]'))
    parsed = files.select("file_name", F.try_parse_json(whole).alias("document"), end.alias("end"))
    member = lambda path: F.expr(f"try_variant_get(document, '{path}', 'string')")
    return parsed.where((member("$[1]") == F.col("end")) & (member("$[0].type") == "FeatureCollection")).drop("end")


def region_shapes_geojson_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named boundaries of all boundary files; unreadable files are listed in a table of their own."""
    files = read_table(spark, base_dir, "boundary_files")
    unreadable = files.select("file_name").join(readable_collections(files).select("file_name"), "file_name", "left_anti")
    write_parquet(unreadable, table_path(spark, base_dir, "unreadable_boundary_files"))
    return boundary_features(files)
