"""Date windows for feature table builds."""

from dataclasses import dataclass
from datetime import date, timedelta

from visitcast.functions.times import shard_name


class FutureWindowError(ValueError):
    """Raised when a requested window starts today or later."""


@dataclass(frozen=True)
class RunWindow:
    """A cohort window from `target_date` to `end`, with visitor history starting `lookback_days` earlier."""

    target_date: date
    end: date
    lookback_days: int

    @classmethod
    def plan(
        cls, target_date: date, target_days: int, lookback_days: int, today: date
    ) -> "RunWindow":
        """Create a window ending `target_days` after `target_date`, capped at `today`."""
        if target_days < 0 or lookback_days < 1:
            raise ValueError(
                "target_days must not be negative and lookback_days must be positive"
            )
        if target_date >= today:
            raise FutureWindowError(
                f"the target date {target_date} must be before today, {today}"
            )
        return cls(
            target_date, min(target_date + timedelta(target_days), today), lookback_days
        )

    @classmethod
    def daily(cls, today: date, lookback_days: int) -> "RunWindow":
        """Create the serving window covering yesterday and today."""
        return cls.plan(today - timedelta(1), 1, lookback_days, today)

    def following(self, target_days: int, today: date) -> "RunWindow":
        """Return the backtest window starting the day after this window ends."""
        return self.plan(
            self.end + timedelta(1), target_days, self.lookback_days, today
        )

    @property
    def scan_start(self) -> date:
        return self.target_date - timedelta(self.lookback_days)

    @property
    def is_scanned(self) -> str:
        """SQL predicate selecting the session shards to scan, including the lookback period."""
        return f"table_suffix BETWEEN '{shard_name(self.scan_start)}' AND '{shard_name(self.end)}'"

    @property
    def is_targeted(self) -> str:
        """SQL predicate selecting the sessions that qualify a visitor for the cohort."""
        return f"table_suffix BETWEEN '{shard_name(self.target_date)}' AND '{shard_name(self.end)}'"
