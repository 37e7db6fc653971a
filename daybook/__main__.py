from daybook.cli import main

raise SystemExit(main())
