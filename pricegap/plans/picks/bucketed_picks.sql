-- uses: current_picks
FROM current_picks
