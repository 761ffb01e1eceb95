"""Domain model shared by all jobs: feeds, consumer groups, alert thresholds and window definitions."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A group of related metrics with its own topic and landing table."""

    name: str
    topic: str
    metrics: tuple[str, ...]
    reading_type: str

    @property
    def table(self) -> str:
        return f"{self.name}_data"

    @property
    def fields(self) -> tuple[str, ...]:
        """The feed's payload field names, in the column order of its landed CSV files."""
        return ("ts", "server_id", *self.metrics)

    def csv_schema(self, reading_type: str | None = None) -> str:
        """Return the DDL schema for the feed's headerless CSV files."""
        metric_fields = ", ".join(
            f"{metric} {reading_type or self.reading_type}" for metric in self.metrics
        )
        return f"ts string, server_id string, {metric_fields}"


@dataclass(frozen=True)
class ConsumerGroup:
    """Feeds that are consumed together and share progress tracking."""

    name: str
    feeds: tuple[Feed, ...]


@dataclass(frozen=True)
class Limits:
    """Alert thresholds per metric. Only readings strictly above the threshold trigger an alert."""

    cpu_pct: float = 81.73
    mem_pct: float = 78.31
    net_in: float = 5534.73
    disk_io: float = 1737.83


@dataclass(frozen=True)
class AlertTexts:
    """Alert messages for a two-metric rule, for when both thresholds are exceeded or only one is."""

    both: str
    first: str
    second: str


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open windows of `size` seconds that start at every multiple of `slide` seconds."""

    size: int = 30
    slide: int = 10

    def __post_init__(self) -> None:
        if self.size <= 0 or self.slide <= 0:
            raise ValueError(
                f"window size and slide must be positive, got {self.size} and {self.slide}"
            )

    @property
    def pane(self) -> int:
        """Pane length in seconds: the largest bucket size that aligns with every window boundary."""
        return math.gcd(self.size, self.slide)

    @property
    def warm_up(self) -> int:
        """Number of windows that start at least one full slide before the first sample of a series."""
        return math.ceil(self.size / self.slide) - 1


# External systems depend on these exact topic names, group names and alert messages.
CPU = Feed("cpu", "topic-cpu", ("cpu_pct",), "float")
MEM = Feed("mem", "topic-mem", ("mem_pct",), "float")
NET = Feed("net", "topic-net", ("net_in", "net_out"), "double")
DISK = Feed("disk", "topic-disk", ("disk_io",), "double")
CPU_MEM_GROUP = ConsumerGroup("consumer-group-1", (CPU, MEM))
NET_DISK_GROUP = ConsumerGroup("consumer-group-2", (NET, DISK))
CPU_MEM_ALERTS = AlertTexts(
    "High CPU + Memory stress", "CPU spike suspected", "Memory saturation suspected"
)
NET_DISK_ALERTS = AlertTexts(
    "Network flood + Disk thrash suspected", "Possible DDoS", "Disk thrash suspected"
)

FEEDS = (CPU, MEM, NET, DISK)
GROUPS = (CPU_MEM_GROUP, NET_DISK_GROUP)
DEFAULT_LIMITS = Limits()
DEFAULT_WINDOW = SlidingWindow()

# A message is on time if logged at most this long after its event time (lateness) or before it (clock skew).
LATENESS_SEC = 20
CLOCK_LEAD_SEC = 5


def get_metrics(feeds: tuple[Feed, ...]) -> tuple[str, ...]:
    return tuple(metric for feed in feeds for metric in feed.metrics)


def get_topics(feeds: tuple[Feed, ...]) -> list[str]:
    return [feed.topic for feed in feeds]


METRICS = get_metrics(FEEDS)
SOURCE_COLUMNS = ("ts", "server_id", *METRICS)
