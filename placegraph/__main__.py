import sys

from placegraph.cli import main

sys.exit(main())
