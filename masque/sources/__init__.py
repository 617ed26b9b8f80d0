"""Sources: table folders, request planning and the REST person source."""
