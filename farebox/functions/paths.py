"""Lake path segments and download-link naming.

A lake path reads ``{service}/{year}/{file}``; trip rows carry it as
``source_file``, relative to the lake root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lake_path(uri: Column | str) -> Column:
    """``service/year/file`` of a lake file, whether its folders are plain or ``key=value``.

    It is cut at the slashes, since a regular expression for the end of a path is tried at each of its characters,
    for every row.
    """
    service, year = (F.substring_index(F.substring_index(F.substring_index(_col(uri), "/", -n), "/", 1), "=", -1)
                     for n in (3, 2))
    return F.concat_ws("/", service, year, file_name(uri))


def service_of(path: Column | str) -> Column:
    """First path segment: the service folder."""
    return F.get(F.split(_col(path), "/"), 0)


def source_year_of(path: Column | str) -> Column:
    """Second path segment as an integer: the year folder; null when it is not a number."""
    return F.get(F.split(_col(path), "/"), 1).try_cast("int")


def file_name(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def service_folder_name(title: Column | str) -> Column:
    """Folder of a service: the first two words of its link title joined without a space.

    "High Volume For-Hire Vehicle Trip Records" gives "HighVolume".
    """
    return F.array_join(F.slice(F.split(_col(title), " "), 1, 2), "")


def url_file_name(href: Column | str) -> Column:
    """Element 4 (from 0) of a link split on "/", query string kept; null when shorter."""
    return F.get(F.split(_col(href), "/"), 4)
