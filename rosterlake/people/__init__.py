"""Person history across monthly rosters, and entity resolution of person ids."""
