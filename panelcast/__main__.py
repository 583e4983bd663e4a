from panelcast.cli import main

raise SystemExit(main())
