"""``python -m tallyloom <job> <tables> <out>``: see :mod:`tallyloom.cli`."""

import sys

from tallyloom.cli import main

sys.exit(main())
