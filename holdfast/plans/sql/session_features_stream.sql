${session_features}
