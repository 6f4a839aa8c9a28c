SELECT * FROM $current_verdicts WHERE source = 'feed'
