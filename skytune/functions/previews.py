"""The preview codec: 'artist|title|image_url' strings.

Encoding does no escaping, so a field holding a pipe produces a string that no
longer splits into three parts; decoding drops such entries silently.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from skytune.rules import PREVIEW_SENTINEL

SENTINEL_TEXT = "|".join(PREVIEW_SENTINEL)


def _shown(c: Column) -> Column:
    return F.coalesce(c, F.lit("None"))


def encode(artist: Column, title: Column, image_url: Column) -> Column:
    """'artist|title|image_url'; a null field prints as 'None'."""
    return F.concat_ws("|", _shown(artist), _shown(title), _shown(image_url))


def encode_struct(entry: Column) -> Column:
    """Encode a struct with fields artist, title and image_url."""
    return encode(entry["artist"], entry["title"], entry["image_url"])


def split_parts(encoded: Column) -> Column:
    """Split on every pipe, keeping empty parts."""
    return F.split(encoded, r"\|", -1)
