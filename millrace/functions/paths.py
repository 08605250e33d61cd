"""Expressions over stored file locations and delivery file names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import col_

# Delivery names: <prefix>_<asset class>_<submitter>_<yyyymmdd>, parts free of '_'.
DELIVERY_NAME_PATTERN = r"{prefix}_([^_]+)_([^_]+)_([0-9]{{8}})"

# Asset classes with their own target table.
ASSET_CLASSES = ("CO", "CR", "EQ", "FX", "IR")


def base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_(path), "/", -1)


def folder(path: Column | str) -> Column:
    """Text before the last '/' (empty when there is none)."""
    return F.regexp_extract(col_(path), r"^(.*)/[^/]*$", 1)


def top_folder(path: Column | str) -> Column:
    """Text before the first '/'."""
    return F.substring_index(col_(path), "/", 1)


def extension(path: Column | str) -> Column:
    """Text after the last '.' of the base name, NULL when it has none."""
    b = base_name(path)
    return F.when(F.instr(b, ".") > 0, F.substring_index(b, ".", -1))


def stem(path: Column | str) -> Column:
    """Base name before its first '.'."""
    return F.substring_index(base_name(path), ".", 1)


def split_uri(path: Column | str) -> dict[str, Column]:
    """Top folder, folder, base name, stem and extension of a location."""
    return {"top": top_folder(path), "folder": folder(path), "base_name": base_name(path),
            "stem": stem(path), "extension": extension(path)}


def parse_delivery_name(path: Column | str, prefix: str = "TRDRPT") -> dict[str, Column]:
    """Asset class, submitter and file date from a delivery's base name.

    The pattern may sit anywhere in the base name and the first match counts.
    Asset class and submitter are upper-cased; an impossible date is NULL,
    and so is every part of a name that does not match.
    """
    b = base_name(path)
    pattern = DELIVERY_NAME_PATTERN.format(prefix=prefix)
    matched = b.rlike(pattern)
    asset = F.upper(F.regexp_extract(b, pattern, 1))
    return {
        "matched": matched,
        "asset_class": F.when(matched, asset),
        "submitter_id": F.when(matched, F.upper(F.regexp_extract(b, pattern, 2))),
        "file_date": F.when(matched, F.try_to_date(F.regexp_extract(b, pattern, 3), "yyyyMMdd")),
        "file_group": F.when(matched, F.concat(F.lit(prefix + "_"), asset)),
    }


def staged_name(path: Column | str) -> Column:
    """The staged (gzip) name of a delivery: upper-cased, '.ZIP' -> '.GZ'."""
    return F.replace(F.upper(base_name(path)), F.lit(".ZIP"), F.lit(".GZ"))


def route_delivery(path: Column | str, asset_class: Column | str, submitter: Column | str,
                   stream: str = "trdrpt", asset_classes: Iterable[str] = ASSET_CLASSES
                   ) -> dict[str, Column]:
    """Target table, staged name and path, and archive path of a delivery."""
    ac = col_(asset_class)
    return {
        "target_table": F.when(ac.isin(list(asset_classes)), F.concat(F.lit("tr_"), F.lower(ac))),
        "staged_name": staged_name(path),
        "staged_path": F.concat(F.lit(f"staging/{stream}/"), staged_name(path)),
        "archive_path": archive_location("per_submitter", path, submitter, asset_class, stream),
    }


# Archive layouts by name, as path templates over a delivery's parts.
ARCHIVE_LAYOUTS = {
    "flat": "archive/{stream}/{base_name}",
    "per_submitter": "archive/{stream}/{submitter}/{base_name}",
    "subfolder_submitter": "archive/{stream}/{subfolder}/{submitter}/{base_name}",
}


def archive_location(template: str, path: Column | str, submitter: Column | str,
                     asset_class: Column | str, stream: str = "trdrpt",
                     subfolder: str = "processed") -> Column:
    """Fill an archive path template (or a layout name from
    ``ARCHIVE_LAYOUTS``) with {stream}, {subfolder}, {submitter},
    {asset_class} and {base_name}; NULL when a used part is NULL."""
    template = ARCHIVE_LAYOUTS.get(template, template)
    parts = {"{submitter}": col_(submitter), "{asset_class}": col_(asset_class),
             "{base_name}": base_name(path)}
    out = F.lit(template.replace("{stream}", stream).replace("{subfolder}", subfolder))
    for token, value in parts.items():
        if token in template:
            out = F.when(value.isNotNull(), F.replace(out, F.lit(token), value))
    return out
