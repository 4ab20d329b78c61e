"""Configuration of an incentive programme's terms."""

import tomllib
from dataclasses import dataclass, fields
from decimal import Decimal


@dataclass(frozen=True)
class Programme:
    """The rates, thresholds and amounts used by the jobs. The defaults are the standard terms."""

    # The label in the `nation` column of the reports.
    nation: str = "NATIONAL"
    # A catalogue category that contains this text (case-insensitive) is a tire category.
    tire_marker: str = "tires"

    # Commission on non-tire sales. Thresholds are fractions of the objective, and the three rates are cumulative.
    entry_threshold: Decimal = Decimal("0.90")
    stretch_threshold: Decimal = Decimal("1.25")
    base_rate: Decimal = Decimal("0.05")
    over_objective_rate: Decimal = Decimal("0.06")
    stretch_rate: Decimal = Decimal("0.07")

    # Bonus in dollars for reaching the first, second and third tire objective. Only the highest tier reached is paid.
    tire_steps: tuple[int, int, int] = (100, 150, 250)

    # Dollar bonus for each region's top dealers by non-tire sales, and dollars per tire for the nation's top sellers.
    top_dealer_places: int = 5
    top_dealer_bonus: int = 300
    top_tire_places: int = 10
    top_tire_rate: int = 3

    # A dealer is paid only if its penetration is above this fraction of its region's mean.
    eligibility_ratio: Decimal = Decimal("0.90")
    # A sales month closes at 00:00 on this day of the following month.
    closing_day: int = 11

    # Correction: a product listed several times in the catalogue counts once per class, not once per row.
    count_parts_once: bool = False
    # Correction: null sales or tire units count as 0, instead of ranking first and making the payout null.
    missing_as_zero: bool = False

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if field.type is Decimal:
                # A float would turn Spark's exact decimal arithmetic into floating point.
                object.__setattr__(self, field.name, Decimal(str(value)))
            elif field.type is int and not (isinstance(value, int) and value >= 0):
                raise ValueError(f"{field.name} must be a whole number, 0 or more")
        object.__setattr__(self, "tire_steps", tuple(self.tire_steps))
        if len(self.tire_steps) != 3 or not all(
            isinstance(step, int) for step in self.tire_steps
        ):
            raise ValueError(
                "tire_steps needs one whole amount for each of the three tire objectives"
            )
        if not 0 < self.entry_threshold <= 1 <= self.stretch_threshold:
            raise ValueError(
                "thresholds must satisfy 0 < entry_threshold <= 1 <= stretch_threshold"
            )
        if not 1 <= self.closing_day <= 28:
            raise ValueError("closing_day must be a day that every month has")

    @classmethod
    def from_toml(cls, text: str) -> "Programme":
        """Parse TOML terms such as ``base_rate = 0.04``. Omitted terms keep their defaults."""
        return cls(**tomllib.loads(text, parse_float=Decimal))


STANDARD = Programme()
