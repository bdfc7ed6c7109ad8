"""Business rule configuration and pipeline run metadata."""

import getpass
import socket
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from rosterlake.schema import FIELDS, HEADER_ALIASES

# Normalized gender labels and the source values that map to them.
FEMALE = "FEMENINO"
MALE = "MASCULINO"
UNKNOWN_GENDER = "NO DEFINIDO"
GENDER_LABELS = {"F": FEMALE, "MUJER": FEMALE, "M": MALE, "HOMBRE": MALE}


@dataclass(frozen=True)
class Rules:
    """Business rules. A run detects rule changes and rebuilds the affected layers.

    ``aliases`` lists the exact source headers for each field, in priority order. ``genders`` maps
    cleaned gender values to labels. ``cut_month`` is the month exported as the annual snapshot.
    """

    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=HEADER_ALIASES.copy)
    genders: Mapping[str, str] = field(default_factory=GENDER_LABELS.copy)
    cut_month: int = 9

    def __post_init__(self) -> None:
        if set(self.aliases) != set(FIELDS):
            raise ValueError(
                f"aliases must cover exactly these fields: {', '.join(FIELDS)}"
            )
        if not 1 <= self.cut_month <= 12:
            raise ValueError(f"cut_month must be 1 to 12, not {self.cut_month}")

    def accepting(self, aliases: Iterable[tuple[str, str]]) -> "Rules":
        """Return a copy with the given ``(field, header)`` aliases added at the lowest priority."""
        headers = dict(self.aliases)
        for name, header in aliases:
            headers[name] = tuple(dict.fromkeys((*headers[name], header)))
        return replace(self, aliases=headers)

    @property
    def field_of_header(self) -> dict[str, str]:
        return {
            header: name for name, headers in self.aliases.items() for header in headers
        }


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class RunContext:
    """A run's start time, user and host, captured once so that all outputs are consistent."""

    started_at: datetime = field(
        default_factory=lambda: datetime.now().replace(microsecond=0)
    )
    user: str = field(default_factory=getpass.getuser)
    host: str = field(default_factory=socket.gethostname)

    @property
    def stamp(self) -> str:
        """Timestamp used to name the run's Gold release."""
        return f"{self.started_at:%y%m%d_%H%M}"

    @property
    def long_stamp(self) -> str:
        """Timestamp used to name the run's reports and log."""
        return f"{self.started_at:%Y%m%d_%H%M%S}"
