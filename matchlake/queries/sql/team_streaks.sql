-- Runs are found in each team's results written as one string of letters.
-- uses: finished_sides
WITH careers AS (
    SELECT team_id, string_agg(result[1], '' ORDER BY utc_date, id, home_away DESC) AS letters,
           last(result ORDER BY utc_date, id, home_away DESC) AS current_result
    FROM finished_sides
    WHERE team_id IS NOT NULL AND utc_date IS NOT NULL AND result IS NOT NULL
    GROUP BY team_id
)
SELECT team_id, length(letters) AS played,
       list_max([length(run) FOR run IN regexp_split_to_array(letters, '[DL]')]) AS longest_wins,
       list_max([length(run) FOR run IN string_split(letters, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN regexp_split_to_array(letters, '[WD]')]) AS longest_losses,
       current_result, length(letters) - length(rtrim(letters, current_result[1])) AS current_length
FROM careers
