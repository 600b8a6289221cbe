-- uses: transition_counts, origin_totals
SELECT loc, next_loc, cnt, total, cnt / total AS probability FROM transition_counts JOIN origin_totals USING (loc)
