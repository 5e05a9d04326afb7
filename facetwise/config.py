"""Parameters shared by the warehouse jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone


@dataclass(frozen=True)
class WarehouseConfig:
    """Inputs that the models treat as constants.

    brand: the shop's brand in lower case; it marks internal referrers, store URLs
        and (upper-cased) the product-line prefix in catalog names.
    store_code_prefix: prefix of the fallback store code ("gl" + country code).
    calendar_start, calendar_end: inclusive range of the date dimension.
    as_of: build time stamped into created_at / updated_at, fixed for repeatable runs.
    lookback_days: days before the stored high-water mark that an incremental
        load re-reads (0 keeps the strict "after the latest day" rule).
    """

    brand: str = "acme"
    store_code_prefix: str = "gl"
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2030, 12, 31)
    as_of: datetime = field(default_factory=lambda: datetime(2031, 1, 1, tzinfo=timezone.utc))
    lookback_days: int = 0

    @property
    def as_of_epoch(self) -> int:
        return int(self.as_of.timestamp())

    @property
    def brand_upper(self) -> str:
        return self.brand.upper()
