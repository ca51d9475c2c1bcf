"""Models trained on booking data. Results do not depend on how the input is partitioned."""
