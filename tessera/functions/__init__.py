"""Column expressions that turn raw text into fields. All run inside the JVM (no Python per row)."""

from tessera.functions.text import (
    click_fields,
    log_code,
    space_tokens,
    strict_integer,
)
from tessera.functions.records import info_fields, score_record

__all__ = ["click_fields", "log_code", "space_tokens", "strict_integer", "info_fields", "score_record"]
