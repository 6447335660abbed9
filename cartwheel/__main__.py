"""``python -m cartwheel <job> --input ... --output ...``."""

import sys

from cartwheel.cli import main

sys.exit(main())
