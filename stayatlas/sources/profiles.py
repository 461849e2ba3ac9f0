"""Versioned site profiles, stored alongside the tables they describe.

The first version is ``site.json``, which may be written by hand and needs only the fields that
override the defaults. Later versions are ``site.1.json`` and so on; the latest takes precedence.
"""

import json
from dataclasses import asdict
from itertools import count, takewhile

from pyspark.sql import SparkSession

from stayatlas.site_profile import DEFAULT_SITE, SiteProfile
from stayatlas.sources import files


def load_site_profile(spark: SparkSession, *directories: str | None) -> SiteProfile:
    """Load the latest profile from the first directory that has one, or return the default."""
    for directory in filter(None, directories):
        if paths := _list_profile_paths(spark, directory):
            return SiteProfile(**json.loads(files.read_text(spark, paths[-1])))
    return DEFAULT_SITE


def save_site_profile(spark: SparkSession, directory: str, site: SiteProfile) -> None:
    """Save ``site`` as the profile for later jobs that read from or write to ``directory``."""
    if site != load_site_profile(spark, directory):
        path = _path(directory, len(_list_profile_paths(spark, directory)))
        files.create_text_atomically(spark, path, json.dumps(asdict(site), indent=2))


def _list_profile_paths(spark: SparkSession, directory: str) -> list[str]:
    paths = (_path(directory, version) for version in count())
    return list(takewhile(lambda path: files.exists(spark, path), paths))


def _path(directory: str, version: int) -> str:
    return f"{directory}/site.{version}.json" if version else f"{directory}/site.json"
