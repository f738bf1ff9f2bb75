-- In the end, the stream has written what batch cleaning writes.
-- uses: cleaned_tips
SELECT * FROM cleaned_tips
