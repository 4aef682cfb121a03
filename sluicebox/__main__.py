import sys

from sluicebox.cli import main

sys.exit(main())
