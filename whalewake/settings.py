"""Configuration of the tracked token, and defaults for ingestion, alerting and training."""

from dataclasses import dataclass

ERA_BLOCKS = 1_000_000
ZERO_ADDRESS = "0x" + "0" * 40
MAX_HASH_LENGTH = 66
MAX_ADDRESS_LENGTH = 42

BLOCKS_PER_RUN = 5
CADENCE_SECONDS = 120

WHALE_THRESHOLD_USD = 50_000
DEFAULT_ALERT_LIMIT = 25
MAX_ALERT_LIMIT = 100

FEATURES = ("tx_count", "total_volume_usd", "avg_tx_size")
MIN_TRANSFERS = 2
RETRAIN_GAP = 0.2


@dataclass(frozen=True)
class Token:
    """A dollar-pegged ERC-20 token. The defaults describe USDC on the Base chain."""

    contract: str = "0x833589fcd6edb6e08f4c7c32d4f71b54bda02913"
    # Keccak-256 of the event signature Transfer(address,address,uint256).
    transfer_topic: str = (
        "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    )
    decimals: int = 6
    first_block: int = 47_025_286

    def __post_init__(self) -> None:
        if not 0 <= self.decimals <= 6:
            raise ValueError(
                "the store keeps six decimal places, so decimals must be 0 to 6"
            )

    @property
    def amount_limit(self) -> int:
        """The smallest raw amount whose USD value overflows the store's 14 integer digits."""
        return 10 ** (14 + self.decimals)


@dataclass(frozen=True)
class ModelSettings:
    """Training hyperparameters for the wallet anomaly model."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42
    min_wallets: int = 50

    def __post_init__(self) -> None:
        if self.trees < 1 or self.sample_size < 2 or self.min_wallets < 2:
            raise ValueError(
                "a forest needs at least one tree and two wallets per tree"
            )
        if self.trees * self.sample_size > 2**20:
            raise ValueError(
                "trees * sample_size must not exceed 2**20: the forest is broadcast"
            )
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")


USDC = Token()
DEFAULT_MODEL = ModelSettings()
