"""Made-up prose for the tests."""

import random

WORDS = ["river", "stone", "amber", "quiet", "lantern", "orchard", "velvet", "harbor", "meadow", "copper",
         "winter", "garden", "marble", "thunder", "willow", "feather", "canyon", "ember", "saddle", "prairie"]


def prose(seed: int, n: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) + choose.choice(["", "s", "ed", "ing"]) for _ in range(n))
