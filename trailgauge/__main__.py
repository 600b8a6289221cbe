import sys

from trailgauge.cli import main

sys.exit(main())
