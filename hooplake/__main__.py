from hooplake.cli import main

raise SystemExit(main())
