"""Job settings, read from ``settings.toml`` beside this module."""

from __future__ import annotations

import tomllib
from functools import cache
from importlib.resources import files


@cache
def setting(name: str) -> str:
    return tomllib.loads(files("rungs").joinpath("settings.toml").read_text())[name]
