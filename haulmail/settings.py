"""Configuration shared across jobs."""

from dataclasses import dataclass
from datetime import date, timedelta

# Models and backtests train on emails sent before this date and are evaluated on the rest.
HOLDOUT_START = date(2026, 4, 1)


@dataclass(frozen=True)
class Settings:
    """Email filters and processing options. All dates are in UTC.

    Attributes:
        start_date: Start date for emails and shipment activity, inclusive.
        end_date: End date for emails, inclusive.
        run_date: Exclusive end date for counting working days. If None, count through `end_date`.
        calendar_start: Inclusive start date for counting working days.
        own_domain: The broker's email domain. All other domains are external.
        load_prefixes: Prefixes that can precede a load number, as in ``BRK123456``.
        search_bodies: Extract shipment identifiers from bodies as well as subjects.
        body_identifier_limit: Maximum shipment identifiers per body, or None for no limit. Keeps a
            daily load sheet from being attributed to all its loads. Runs log truncation metrics.
        clean_by_line: Clean bodies line by line instead of flattening them into one line.
        multi_message_only: Exclude single-message conversations.
        internal_senders_only: Keep only emails from staff. External emails still count towards
            conversation length.
    """

    start_date: date = date(2026, 1, 1)
    end_date: date = date(2026, 5, 11)
    run_date: date | None = None
    calendar_start: date = date(2024, 1, 1)
    own_domain: str = "internal.example"
    load_prefixes: tuple[str, ...] = ("BRK", "L")
    search_bodies: bool = True
    body_identifier_limit: int | None = 20
    clean_by_line: bool = False
    multi_message_only: bool = True
    internal_senders_only: bool = False

    def __post_init__(self) -> None:
        if self.end_date < self.start_date:
            raise ValueError(
                f"end_date {self.end_date} is before start_date {self.start_date}"
            )
        if not self.own_domain or "@" in self.own_domain:
            raise ValueError(
                f"own_domain must be a bare domain, got {self.own_domain!r}"
            )
        if not self.load_prefixes or not all(self.load_prefixes):
            raise ValueError(
                "load_prefixes needs at least one prefix, and none may be empty"
            )
        if (self.body_identifier_limit or 0) < 0:
            raise ValueError("body_identifier_limit must not be negative")

    @property
    def calendar_end(self) -> date:
        """The exclusive end date for counting elapsed working days."""
        return self.run_date or self.end_date + timedelta(days=1)


@dataclass(frozen=True)
class Thresholds:
    """Minimums a contact history must meet to send requests to its top address automatically.

    Attributes:
        min_total: Minimum number of emails in the history.
        min_top_pct: Minimum share of the most frequently used address, in percent.
        min_unique: Minimum number of distinct addresses.
    """

    min_total: int = 10
    min_top_pct: float = 70.0
    min_unique: int = 1


DEFAULT_SETTINGS = Settings()
DEFAULT_THRESHOLDS = Thresholds()
