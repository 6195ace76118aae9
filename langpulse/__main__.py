import sys

from langpulse.cli import main

sys.exit(main())
