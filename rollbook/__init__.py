"""Spark jobs that turn captured pages of a public register into clean, analysis-ready tables."""

from rollbook.runtime import build_session
from rollbook.site import DEFAULT_SITE, Site

__all__ = ["DEFAULT_SITE", "Site", "build_session"]
