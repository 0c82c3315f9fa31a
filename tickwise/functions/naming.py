"""Ticker symbol and asset class from an archive file's name and folder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset-class label written to the bars table for each archive folder.
ASSET_CLASS_BY_DIR = {"stocks": "stocks", "etfs": "ETFs"}


def symbol_from_file_name(file_name: Column) -> Column:
    """The file name up to, not including, its first dot, taken literally.

    ``BRK.A.csv`` and ``BRK.B.csv`` both give ``BRK``; ``NA.csv`` gives the
    text ``NA``; a name without a dot is its own symbol.
    """
    return F.substring_index(file_name, ".", 1)


def security_name_from_dir(asset_dir: Column) -> Column:
    """'stocks' for the stocks folder, 'ETFs' for the etfs folder, else NULL."""
    expr = F.lit(None).cast("string")
    for folder, label in ASSET_CLASS_BY_DIR.items():
        expr = F.when(asset_dir == folder, F.lit(label)).otherwise(expr)
    return expr


def decoded_file_name(path: Column) -> Column:
    """The literal file name of a scanned file (``_metadata.file_path``).

    Spark reports file paths URL-encoded (``X#.csv`` arrives as ``X%23.csv``);
    a literal ``+`` must survive decoding, so it is escaped first.
    """
    name = F.substring_index(path, "/", -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def decoded_parent_dir(path: Column) -> Column:
    """The name of the folder holding a scanned file, decoded."""
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.url_decode(F.replace(parent, F.lit("+"), F.lit("%2B")))
