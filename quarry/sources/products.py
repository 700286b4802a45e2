"""The product feed: one ``<product>`` XML element per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared shape of one <product> element; attributes carry a '_' prefix.
PRODUCT_XML_SCHEMA = (
    "_product_id string, color string, model_name string, model_number string, "
    "size string, price struct<_base_price double, _color_adj double, _size_adj double, usd double>")


def _strip(c: Column) -> Column:
    """Remove surrounding white space, line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def load_products(fragments: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Flatten each element; products without a usd price are dropped.

    Parsing is Spark's built-in XML reader (``from_xml``), per row in the JVM.
    """
    return flatten_products(fragments.select(F.from_xml(F.col(xml_col), PRODUCT_XML_SCHEMA).alias("p")).select("p.*"))


def flatten_products(elements: DataFrame) -> DataFrame:
    """Product rows of parsed elements, wherever they were read from."""
    return (elements.select(F.struct("*").alias("p"))
            .where(F.col("p.price.usd").isNotNull())
            .select(F.col("p._product_id").alias("product_id"),
                    _strip(F.col("p.color")).alias("color"),
                    _strip(F.col("p.model_name")).alias("model_name"),
                    _strip(F.col("p.model_number")).alias("model_number"),
                    F.col("p.price._base_price").alias("base_price"),
                    F.col("p.price._color_adj").alias("color_adj"),
                    F.col("p.price._size_adj").alias("size_adj"),
                    F.col("p.price.usd").alias("price"),
                    _strip(F.col("p.size")).alias("size")))
